-- Net sales per calendar month and category.
WITH {sales_lines}, cal AS (SELECT DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM calendar_days)
SELECT strftime(lines.day, '%Y-%m') AS month_name, category, CAST(CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS DOUBLE) / 100 AS total_sales
FROM lines JOIN cal ON lines.day = cal.day GROUP BY 1, 2
