WITH steps AS (
    SELECT *, content_date - lag(content_date) OVER (PARTITION BY schemaname, tblname ORDER BY content_date) AS step
    FROM archive_catalog WHERE deleted_at IS NULL
), runs AS (
    SELECT *, count(*) FILTER (step > 1) OVER (PARTITION BY schemaname, tblname ORDER BY content_date) AS run FROM steps
)
SELECT schemaname, tblname, min(content_date) AS first_date, max(content_date) AS last_date, count(*) AS slices,
       sum(content_rows)::bigint AS content_rows, (max(step) FILTER (step > 1) - 1)::int AS gap_days
FROM runs
GROUP BY schemaname, tblname, run
