-- Net sales per category and month with category subtotals and a grand total.
WITH {sales_lines},
t AS (
  SELECT category, strftime(day, '%Y-%m') AS month, SUM(net) AS s, count(*) AS n, GROUPING(category, strftime(day, '%Y-%m')) AS g
  FROM lines GROUP BY ROLLUP (category, strftime(day, '%Y-%m'))
)
SELECT CASE g WHEN 0 THEN 'category_month' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category, month, CAST(CAST(ROUND(s, 2) * 100 AS HUGEINT) AS DOUBLE) / 100 AS total_sales, CAST(n AS BIGINT) AS sales_rows FROM t
