SELECT coalesce(f.file_path, e.file_name) AS file_path,
       CASE WHEN f.file_path IS NULL THEN CASE WHEN count(e.id) > count(deleted_at) THEN 'missing_file' END
            WHEN count(e.id) > 0 AND count(e.id) = count(deleted_at) THEN 'leftover_file'
            WHEN count(e.id) = 0 AND regexp_full_match(f.file_path, '[^/]+/[0-9]{8}/[^/]+\.backup\.gz')
                AND try_strptime(split_part(f.file_path, '/', 2), '%Y%m%d') >= DATE '0001-01-01' THEN 'orphan_file'
            WHEN count(e.id) = 0 THEN 'foreign_file'
            WHEN size_bytes = 0 THEN 'empty_file'
            WHEN bool_or(deleted_at IS NULL AND p.id IS NULL) THEN 'no_policy' END AS finding,
       min(e.id) AS entry_id, size_bytes
FROM archive_files f
FULL JOIN archive_catalog e ON e.file_name = f.file_path
LEFT JOIN retention_policies p ON p.id = e.data_id
GROUP BY f.file_path, e.file_name, size_bytes
HAVING finding IS NOT NULL
