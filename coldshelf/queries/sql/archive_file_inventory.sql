WITH paths AS (
    SELECT *, split_part(file_path, '/', 3) AS name,
           try_strptime(split_part(file_path, '/', 2), '%Y%m%d')::date AS content_date
    FROM archive_files
    WHERE regexp_full_match(file_path, '[^/]+/[0-9]{8}/[^/]+\.backup\.gz')
)
SELECT file_path, split_part(file_path, '/', 1) AS schemaname, left(name, -length('.backup.gz')) AS tblname,
       content_date, size_bytes, modified_at
FROM paths
WHERE content_date >= DATE '0001-01-01'
