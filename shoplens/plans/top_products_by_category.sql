-- Product names ranked first or second by net sales in their category, ties kept.
WITH {sales_lines},
t AS (SELECT category, product_name, CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS c FROM lines GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY c DESC NULLS LAST) AS rk FROM t)
SELECT category, product_name, CAST(c AS DOUBLE) / 100 AS total_sales FROM r WHERE rk <= 2
