WITH entries AS (
    SELECT e.*, size_bytes, deleted_at IS NULL AS live
    FROM archive_catalog e LEFT JOIN archive_files ON file_path = file_name
)
SELECT schemaname, tblname, count(*) FILTER (live) AS live_slices, count(*) FILTER (NOT live) AS deleted_slices,
       min(content_date) FILTER (live) AS content_min_date, max(content_date) FILTER (live) AS content_max_date,
       coalesce(sum(content_rows) FILTER (live), 0)::bigint AS content_rows,
       coalesce(sum(size_bytes) FILTER (live), 0)::bigint AS file_size,
       count(*) FILTER (live AND size_bytes IS NULL) AS missing_files,
       min(archived_at) AS first_archived_at, max(deleted_at) AS last_deleted_at
FROM entries
GROUP BY ALL
