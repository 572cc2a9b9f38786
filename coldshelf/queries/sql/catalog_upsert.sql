WITH reports AS (
    SELECT schemaname, replace(tblname, '"', '') AS tblname, content_date,
           first(c ORDER BY changed_at, change_id) AS earliest, last(c ORDER BY changed_at, change_id) AS latest
    FROM catalog_changes c
    WHERE change_kind = 'archived' AND data_id IS NOT NULL AND blsingle_tbl_arch IS NOT NULL
      AND file_name IS NOT NULL AND content_rows IS NOT NULL
    GROUP BY ALL
)
SELECT schemaname, tblname, content_date, data_id, blsingle_tbl_arch, file_name, content_rows, archived_at,
       restored_at, deleted_at, restore_template, purged_at
FROM archive_catalog ANTI JOIN reports USING (schemaname, tblname, content_date)
UNION ALL
SELECT schemaname, tblname, content_date, coalesce(e.data_id, earliest.data_id),
       coalesce(e.blsingle_tbl_arch, earliest.blsingle_tbl_arch), latest.file_name, latest.content_rows,
       latest.changed_at, NULL, NULL, nullif(latest.restore_template, ''), NULL
FROM reports LEFT JOIN archive_catalog e USING (schemaname, tblname, content_date)
