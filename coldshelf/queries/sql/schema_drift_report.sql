WITH matches AS (
    SELECT DISTINCT p.id AS data_id, schemaname, tablename AS tblname, restore_template
    FROM retention_policies p JOIN table_listing USING (schemaname)
    WHERE try(regexp_matches(tablename, tblname_pattern))
      AND restore_template IN (SELECT table_schema || '.' || table_name FROM table_columns)
), present AS (
    SELECT m.*, c.* FROM matches m JOIN table_columns c ON table_schema = schemaname AND table_name = tblname
), wanted AS (
    SELECT m.*, c.* FROM matches m JOIN table_columns c ON table_schema || '.' || table_name = restore_template
)
SELECT data_id, schemaname, tblname, column_name,
       CASE WHEN p.data_type IS NULL THEN 'missing' WHEN w.data_type IS NULL THEN 'extra'
            WHEN p.data_type <> w.data_type THEN 'type'
            WHEN rank() OVER (shared ORDER BY p.ordinal_position, column_name)
                <> rank() OVER (shared ORDER BY w.ordinal_position, column_name) THEN 'moved' END AS drift,
       p.data_type AS table_type, w.data_type AS template_type
FROM present p FULL JOIN wanted w USING (data_id, schemaname, tblname, column_name)
WINDOW shared AS (PARTITION BY data_id, schemaname, tblname, p.data_type IS NULL OR w.data_type IS NULL)
QUALIFY drift IS NOT NULL
