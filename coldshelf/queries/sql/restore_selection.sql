SELECT e.id, data_id, file_name, e.schemaname, tblname, blsingle_tbl_arch, content_date, content_rows,
       e.restore_template, p.restore_template AS current_template
FROM archive_catalog e JOIN retention_policies p ON p.id = e.data_id
WHERE deleted_at IS NULL AND content_date <= DATE '2023-09-30'
