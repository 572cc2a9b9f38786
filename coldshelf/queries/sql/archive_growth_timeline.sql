WITH days AS (
    SELECT data_id,
           unnest(generate_series(min(archived_at::date), DATE '2024-08-31', INTERVAL 1 DAY))::date AS report_date
    FROM archive_catalog GROUP BY data_id
)
SELECT data_id, report_date,
       sum(if(archived_at::date = report_date, content_rows, 0))::bigint AS rows_added,
       sum(if(deleted_at::date = report_date, content_rows, 0))::bigint AS rows_removed,
       sum(if(archived_at::date <= report_date, content_rows, 0)
           - if(deleted_at::date <= report_date, content_rows, 0))::bigint AS rows_stored
FROM days JOIN archive_catalog USING (data_id)
GROUP BY ALL
