-- The hundred users with the highest net sales of placed orders.
WITH {sales_lines},
t AS (SELECT user_id, CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS c, count(DISTINCT order_id) AS orders FROM lines WHERE user_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY c DESC, user_id) AS rk FROM t WHERE c IS NOT NULL)
SELECT CAST(rk AS INTEGER) AS sales_rank, user_id, CAST(c AS DOUBLE) / 100 AS total_sales, CAST(orders AS BIGINT) AS orders FROM r WHERE rk <= 100
