WITH months AS (
    SELECT data_id, date_trunc('month', content_date + keep_arch_days)::date AS expiry_month, count(*) AS slices,
           count(DISTINCT (e.schemaname, tblname)) AS source_tables, sum(content_rows)::bigint AS content_rows,
           coalesce(sum(size_bytes), 0)::bigint AS freed_bytes
    FROM archive_catalog e
    JOIN retention_policies p ON p.id = e.data_id
    LEFT JOIN archive_files ON file_path = file_name
    WHERE deleted_at IS NULL AND keep_arch_days > 0 AND content_date + keep_arch_days >= DATE '2024-08-31'
    GROUP BY ALL
)
SELECT *, (sum(freed_bytes) OVER (PARTITION BY data_id ORDER BY expiry_month))::bigint AS freed_bytes_total FROM months
