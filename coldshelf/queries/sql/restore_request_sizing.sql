WITH entries AS (
    SELECT e.*, size_bytes, blsingle_tbl_arch AND t.tablename IS NULL AS needs_table
    FROM archive_catalog e
    LEFT JOIN archive_files ON file_path = file_name
    LEFT JOIN (SELECT DISTINCT * FROM table_listing) t ON t.schemaname = e.schemaname AND t.tablename = e.tblname
    WHERE deleted_at IS NULL AND purged_at IS NOT NULL AND restored_at IS NULL
      AND data_id IN (SELECT id FROM retention_policies)
)
SELECT request_id, count(id) AS slices, coalesce(sum(content_rows), 0)::bigint AS content_rows,
       coalesce(sum(size_bytes), 0)::bigint AS file_size, count(id) - count(size_bytes) AS missing_files,
       count(DISTINCT (schemaname, tblname)) FILTER (needs_table) AS tables_to_create
FROM restore_requests
LEFT JOIN entries ON content_date <= restore_to_this_date AND coalesce(type_archive, 0) IN (0, data_id)
GROUP BY request_id
