WITH dated AS (
    SELECT true AS is_order, CAST(o_orderdate AS date) AS day FROM orders
    UNION ALL
    SELECT false, CAST(o_orderdate AS date) FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
), fates AS (
    SELECT *, day < DATE '1998-02-28' AS archived, (archived AND day > DATE '1996-06-15') IS NOT TRUE AS hot FROM dated
)
SELECT CAST(date_trunc('month', day) AS date) AS order_month,
       count(*) FILTER (archived AND is_order) AS archived_orders,
       count(*) FILTER (archived AND NOT is_order) AS archived_lines,
       count(*) FILTER (hot AND is_order) AS hot_orders,
       count(*) FILTER (hot AND NOT is_order) AS hot_lines
FROM fates
GROUP BY order_month
