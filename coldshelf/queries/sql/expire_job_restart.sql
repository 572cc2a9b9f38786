WITH entries AS (
    SELECT e.*, coalesce(deleted_at IS NULL AND keep_arch_days > 0
                         AND content_date + keep_arch_days < DATE '2024-08-31', false) AS expired_now,
           bool_or(deleted_at IS NULL AND NOT expired_now) OVER (PARTITION BY file_name) AS file_in_use
    FROM archive_catalog e LEFT JOIN retention_policies p ON p.id = e.data_id
)
SELECT DISTINCT file_path, size_bytes, file_in_use IS TRUE AS live
FROM archive_files LEFT JOIN entries ON file_name = file_path
WHERE file_in_use IS NOT FALSE
