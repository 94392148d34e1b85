-- Per calendar month, percent of rows placed and cancelled; orderless days count as rows.
WITH cal AS (SELECT DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM calendar_days),
o AS (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day, status FROM order_rows),
j AS (SELECT cal.day, o.status, o.day IS NULL AS empty FROM cal LEFT JOIN o ON o.day = cal.day WHERE cal.day IS NOT NULL),
m AS (SELECT strftime(day, '%Y-%m') AS month, count(*) AS n,
             count(*) FILTER (WHERE status = 'placed') AS placed, count(*) FILTER (WHERE status = 'cancelled') AS cancelled
      FROM j GROUP BY 1)
SELECT month, CASE WHEN n = 0 THEN NULL ELSE CAST(sign(placed) * sign(n) * ((abs(placed) * 20000 + abs(n)) // (2 * abs(n))) AS DOUBLE) / 100 END AS completed_orders, CASE WHEN n = 0 THEN NULL ELSE CAST(sign(cancelled) * sign(n) * ((abs(cancelled) * 20000 + abs(n)) // (2 * abs(n))) AS DOUBLE) / 100 END AS cancelled_orders FROM m ORDER BY month
