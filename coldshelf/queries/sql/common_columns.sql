WITH templates AS (
    SELECT *, table_schema || '.' || table_name AS template
    FROM table_columns
    WHERE template IN (SELECT restore_template FROM retention_policies)
)
SELECT w.template AS current_template, t.table_schema, t.table_name, count(c.column_name) AS shared_count,
       string_agg(c.column_name, ',' ORDER BY w.ordinal_position, w.column_name) AS column_list
FROM templates w
JOIN (SELECT DISTINCT table_schema, table_name FROM table_columns) t ON t.table_schema = w.table_schema
LEFT JOIN table_columns c
    ON c.table_schema = t.table_schema AND c.table_name = t.table_name AND c.column_name = w.column_name
GROUP BY ALL
