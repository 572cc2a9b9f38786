WITH records AS (
    SELECT schemaname || '/' || strftime(valid_until, '%Y%m%d') || '/' || tblname || '.backup.gz' AS file_path,
           list_transform(
               [rate_id::text, carrier_id::text, dial_prefix, destination, price::text, rate_state,
                valid_from::text, valid_until::text],
               lambda v: CASE WHEN v IS NULL THEN 'NULL'
                              WHEN v = 'NULL' OR regexp_matches(v, '[;"\r\n]') THEN '"' || replace(v, '"', '""') || '"'
                              ELSE v END) AS fields
    FROM rate_records
    WHERE valid_until < DATE '2024-02-29' AND schemaname SIMILAR TO '[^/]+' AND tblname SIMILAR TO '[^/]+'
)
SELECT file_path, count(*) AS content_rows,
       (strlen('rate_id;carrier_id;dial_prefix;destination;price;rate_state;valid_from;valid_until') + 1
        + sum(strlen(array_to_string(fields, ';')) + 1))::bigint AS text_bytes
FROM records
GROUP BY file_path
