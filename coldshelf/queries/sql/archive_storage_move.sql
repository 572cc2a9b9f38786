SELECT id, file_name, file_path IS NOT NULL AS copied, octet_length(file_data) AS copied_bytes,
       sha256(file_data) AS copy_sha256
FROM archive_catalog LEFT JOIN archive_files ON file_path = file_name
WHERE deleted_at IS NULL
