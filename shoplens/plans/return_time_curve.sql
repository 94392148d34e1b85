-- Share of buyers without a second order day, by days since their first (Kaplan-Meier).
WITH d AS (
  SELECT DISTINCT user_id, TRY_CAST(date AS DATE) AS day FROM order_rows
  WHERE status = 'placed' AND user_id IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL),
n AS (SELECT user_id, day, row_number() OVER (PARTITION BY user_id ORDER BY day) AS k FROM d),
b AS (
  SELECT f.user_id, s.day IS NOT NULL AS returned, coalesce(s.day, (SELECT max(day) FROM d)) - f.day AS days
  FROM n f LEFT JOIN n s ON s.user_id = f.user_id AND s.k = 2 WHERE f.k = 1),
r AS (SELECT days, count(*) AS returned FROM b WHERE returned GROUP BY days),
q AS (SELECT r.days, r.returned, (SELECT count(*) FROM b WHERE b.days >= r.days) AS at_risk FROM r)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY days) AS not_returned_share FROM q
