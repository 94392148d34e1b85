-- Monthly cancellation percent, the previous month's and their relative change.
WITH cal AS (SELECT DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM calendar_days),
o AS (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day, status FROM order_rows),
j AS (SELECT cal.day, o.status FROM cal LEFT JOIN o ON o.day = cal.day WHERE cal.day IS NOT NULL),
m AS (SELECT strftime(day, '%Y-%m') AS month, count(*) AS n, count(*) FILTER (WHERE status = 'cancelled') AS c FROM j GROUP BY 1),
r AS (SELECT month, sign(c) * ((abs(c) * 20000 + n) // (2 * n)) AS bp FROM m),
x AS (SELECT month, bp, lag(bp) OVER (ORDER BY month) AS prev FROM r)
SELECT month, CAST(bp AS DOUBLE) / 100 AS this_month, CAST(prev AS DOUBLE) / 100 AS prev_month,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE CASE WHEN prev = 0 THEN NULL ELSE CAST(sign(bp - prev) * sign(prev) * ((abs(bp - prev) * 20000 + abs(prev)) // (2 * abs(prev))) AS DOUBLE) / 100 END END AS month_over_month_change FROM x
