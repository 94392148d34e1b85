-- Net sales, sales rows and orders for every calendar day, zero when there are none.
WITH {sales_lines}, cal AS (SELECT DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM calendar_days),
t AS (SELECT day, CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS c, count(*) AS n, count(DISTINCT order_id) AS orders FROM lines WHERE day IS NOT NULL GROUP BY 1)
SELECT cal.day, CAST(coalesce(t.c, 0) AS DOUBLE) / 100 AS net_sales, CAST(coalesce(t.n, 0) AS BIGINT) AS sales_rows,
       CAST(coalesce(t.orders, 0) AS BIGINT) AS orders
FROM cal LEFT JOIN t ON t.day = cal.day WHERE cal.day IS NOT NULL
