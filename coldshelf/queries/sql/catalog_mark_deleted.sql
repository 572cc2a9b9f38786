WITH reports AS (
    SELECT schemaname, replace(tblname, '"', '') AS tblname, content_date, max(changed_at) AS stamp
    FROM catalog_changes WHERE change_kind = 'deleted' GROUP BY ALL
)
SELECT id, schemaname, tblname, content_date, content_rows, stamp IS NOT NULL AS stamped,
       coalesce(stamp, deleted_at) AS deleted_at
FROM archive_catalog LEFT JOIN reports USING (schemaname, tblname, content_date)
