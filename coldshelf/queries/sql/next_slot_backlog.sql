WITH times AS (
    SELECT schemaname, started_at AS happened_at FROM call_records
    UNION ALL
    SELECT schemaname, logged_at FROM log_records
), days AS (
    SELECT DISTINCT day + unnest(range(70))::int AS day FROM (SELECT DISTINCT happened_at::date AS day FROM times)
), slots AS (
    SELECT data_id, day::timestamptz + to_microseconds(work_start) AS slot
    FROM run_schedules JOIN days ON CASE check_interval
        WHEN 'WEEK' THEN len(check_interval_days) IN (0, 7)
            OR list_has_any(check_interval_days, [dayofweek(day), isodow(day)])
        WHEN 'MONTH' THEN len(check_interval_days) = 0 OR list_contains(check_interval_days, day(day))
            OR list_contains(check_interval_days, -1) AND day = last_day(day) END
    WHERE enabled
)
SELECT s.data_id, s.slot, count(*) AS backlog_rows
FROM times
JOIN retention_policies p USING (schemaname)
ASOF JOIN slots s ON s.data_id = p.id AND happened_at < s.slot
GROUP BY ALL
