SELECT schemaname, tblname, started_at::date AS content_date, count(*) AS content_rows,
       min(started_at) AS first_at, max(started_at) AS last_at,
       coalesce(sum(charge), 0)::decimal(24, 6) AS charge_sum,
       count(*) - count(note) AS null_notes, coalesce(sum(strlen(note)), 0)::bigint AS note_bytes
FROM call_records
WHERE started_at < DATE '2024-02-29'
GROUP BY ALL
