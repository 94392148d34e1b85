-- Distinct users per bucket of days between consecutive placed rows, in label order.
WITH p AS (SELECT user_id, order_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM order_rows WHERE status = 'placed' AND user_id IS NOT NULL),
r AS (SELECT user_id, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS gap FROM p WHERE day IS NOT NULL),
b AS (
  SELECT DISTINCT user_id, CASE WHEN gap < 8 THEN '0-7 days' WHEN gap <= 30 THEN '8-30 days' WHEN gap <= 60 THEN '31-60 days'
                               WHEN gap <= 90 THEN '61-90 days' WHEN gap <= 120 THEN '91-120 days' ELSE 'more than 120 days' END AS bucket
  FROM r WHERE gap IS NOT NULL
)
SELECT bucket AS datediff_between_orders, CAST(count(*) AS BIGINT) AS user_count FROM b GROUP BY bucket ORDER BY bucket
