-- Per month and category, net sales and the share of that month.
WITH {sales_lines}, cal AS (SELECT DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM calendar_days),
t AS (SELECT strftime(lines.day, '%Y-%m') AS month, category, CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS c FROM lines JOIN cal ON lines.day = cal.day GROUP BY 1, 2),
x AS (SELECT *, SUM(c) OVER (PARTITION BY month) AS total FROM t)
SELECT month, category, CAST(c AS DOUBLE) / 100 AS total_sales, CASE WHEN total = 0 THEN NULL ELSE CAST(sign(c) * sign(total) * ((abs(c) * 20000 + abs(total)) // (2 * abs(total))) AS DOUBLE) / 100 END AS month_share FROM x
