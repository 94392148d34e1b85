-- Percent of rows cancelled per calendar month and category.
WITH cal AS (SELECT DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM calendar_days),
o AS (SELECT CASE WHEN regexp_full_match(o.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(o.date, '%Y-%m-%d') AS DATE) END AS day, o.status, p.category FROM order_rows o JOIN products p ON o.product_id = p.id),
m AS (SELECT strftime(o.day, '%Y-%m') AS month, category, count(*) AS n, count(*) FILTER (WHERE status = 'cancelled') AS c
      FROM o JOIN cal ON o.day = cal.day GROUP BY 1, 2)
SELECT month, category, CASE WHEN n = 0 THEN NULL ELSE CAST(sign(c) * sign(n) * ((abs(c) * 20000 + abs(n)) // (2 * abs(n))) AS DOUBLE) / 100 END AS cancelled_orders FROM m ORDER BY month
