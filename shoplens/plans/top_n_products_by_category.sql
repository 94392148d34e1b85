-- The five best-selling products per category by net sales.
WITH {sales_lines},
t AS (SELECT category, product_id, product_name, CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS c FROM lines GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY c DESC NULLS LAST, product_id) AS rk FROM t)
SELECT category, CAST(rk AS INTEGER) AS sales_rank, product_id, product_name, CAST(c AS DOUBLE) / 100 AS total_sales FROM r WHERE rk <= 5
