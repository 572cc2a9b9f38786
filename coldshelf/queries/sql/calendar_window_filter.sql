WITH days AS (
    SELECT DISTINCT unnest([started_at::date, started_at::date - 1]) AS window_day FROM call_records
), windows AS (
    SELECT data_id, window_day, epoch_us(window_day) + work_start AS opens,
           epoch_us(window_day + (work_stop < work_start)::int) + work_stop AS closes
    FROM run_schedules JOIN days ON CASE check_interval
        WHEN 'MONTH' THEN list_contains(check_interval_days, day(window_day))
            OR list_contains(check_interval_days, -1) AND window_day = last_day(window_day)
        ELSE list_contains(check_interval_days, isodow(window_day)) END
    WHERE enabled
)
SELECT data_id, call_id, schemaname, tblname, started_at, window_day
FROM call_records JOIN windows ON epoch_us(started_at) BETWEEN opens AND closes
