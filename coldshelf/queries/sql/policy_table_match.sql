SELECT DISTINCT p.id AS data_id, t.schemaname, t.tablename AS tblname, p.entity
FROM retention_policies p JOIN table_listing t USING (schemaname)
WHERE try(regexp_matches(t.tablename, p.tblname_pattern))
