SELECT schemaname, tblname, started_at::date AS content_date, count(*) AS content_rows, count(*) AS read_rows,
       coalesce(sum(charge), 0)::decimal(24, 6) AS charge_sum, max(started_at) AS last_at
FROM call_records
WHERE started_at IS NOT NULL
GROUP BY ALL
