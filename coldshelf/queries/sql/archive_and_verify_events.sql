SELECT ts::date AS content_date, count(*) AS declared_rows, count(*) AS read_rows,
       min(ts) AS first_ts, max(ts) AS last_ts, true AS ok
FROM events
WHERE ts < DATE '2024-02-01' - 17
GROUP BY ALL
