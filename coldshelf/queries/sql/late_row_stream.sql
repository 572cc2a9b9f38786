SELECT schemaname, tblname, content_date, count(*) AS late_rows, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, deleted_at IS NULL AS archive_live
FROM call_records JOIN archive_catalog USING (schemaname, tblname)
WHERE started_at::date = content_date AND loaded_at > archived_at
GROUP BY ALL
