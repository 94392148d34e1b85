-- Net sales per category and its share of all net sales.
WITH {sales_lines},
t AS (SELECT category AS category, CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS c FROM lines GROUP BY 1),
x AS (SELECT *, SUM(c) OVER () AS total FROM t)
SELECT category, CAST(c AS DOUBLE) / 100 AS total_sales, CASE WHEN total = 0 THEN NULL ELSE CAST(sign(c) * sign(total) * ((abs(c) * 20000 + abs(total)) // (2 * abs(total))) AS DOUBLE) / 100 END AS percentage_contribution
FROM x
