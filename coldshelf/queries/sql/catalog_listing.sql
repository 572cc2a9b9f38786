SELECT p.id AS policy_id, e.id, data_id, schemaname, tblname, blsingle_tbl_arch, content_date, content_rows,
       archived_at, restored_at, deleted_at
FROM archive_catalog e JOIN retention_policies p USING (schemaname)
