-- Net sales per year, the previous year's sales and the percent change.
WITH {sales_lines},
t AS (SELECT CAST(year(day) AS INTEGER) AS year, CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS c FROM lines WHERE day IS NOT NULL GROUP BY 1)
SELECT t.year, CAST(t.c AS DOUBLE) / 100 AS total_sales, CAST(p.c AS DOUBLE) / 100 AS prev_year_sales,
       CASE WHEN p.c IS NULL OR p.c = 0 THEN NULL ELSE CASE WHEN p.c = 0 THEN NULL ELSE CAST(sign(t.c - p.c) * sign(p.c) * ((abs(t.c - p.c) * 20000 + abs(p.c)) // (2 * abs(p.c))) AS DOUBLE) / 100 END END AS change_percentage
FROM t LEFT JOIN t p ON p.year = t.year - 1
