-- Net sales per calendar month, the previous month with sales and the percent change.
WITH {sales_lines}, cal AS (SELECT DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM calendar_days),
t AS (SELECT strftime(lines.day, '%Y-%m') AS month_name, CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS c FROM lines JOIN cal ON lines.day = cal.day GROUP BY 1),
x AS (SELECT *, lag(c) OVER (ORDER BY month_name) AS p FROM t)
SELECT month_name, CAST(c AS DOUBLE) / 100 AS this_month_sales, CAST(p AS DOUBLE) / 100 AS prev_month_sales,
       CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE CASE WHEN p = 0 THEN NULL ELSE CAST(sign(c - p) * sign(p) * ((abs(c - p) * 20000 + abs(p)) // (2 * abs(p))) AS DOUBLE) / 100 END END AS mom_change_percentage FROM x
