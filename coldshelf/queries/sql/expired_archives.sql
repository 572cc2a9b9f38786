SELECT e.id, data_id, e.schemaname, tblname, content_date, file_name, content_rows,
       (content_date + keep_arch_days)::timestamptz AS expires_at
FROM archive_catalog e JOIN retention_policies p ON p.id = e.data_id
WHERE deleted_at IS NULL AND keep_arch_days > 0 AND content_date + keep_arch_days < DATE '2024-08-31'
