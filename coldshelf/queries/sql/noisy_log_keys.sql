WITH counts AS (
    SELECT date_trunc('month', logged_at)::date AS log_month, log_key, count(*) AS key_rows
    FROM log_records WHERE log_key IS NOT NULL AND logged_at IS NOT NULL GROUP BY ALL
)
SELECT log_month, log_key, (sum(key_rows) OVER (PARTITION BY log_month))::bigint AS month_rows, key_rows
FROM counts
QUALIFY key_rows * 50 >= month_rows
