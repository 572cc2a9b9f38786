WITH reports AS (
    SELECT schemaname, replace(tblname, '"', '') AS tblname, content_date, max(changed_at) AS stamp
    FROM catalog_changes WHERE change_kind = 'restored' GROUP BY ALL
)
SELECT e.id, e.schemaname, e.tblname, e.content_date, stamp IS NOT NULL AS stamped,
       coalesce(stamp, e.restored_at) AS restored_at,
       coalesce(stamp, e.restored_at)::date + p.keep_restore_days AS held_through
FROM archive_catalog e
LEFT JOIN reports USING (schemaname, tblname, content_date)
LEFT JOIN retention_policies p ON p.id = e.data_id
