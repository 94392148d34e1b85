-- Per user, the first visit, the first order at or after it, and the whole seconds between.
WITH t AS (
  SELECT user_id, action_type, CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(action_timestamp AS TIMESTAMP) END AS ts FROM user_actions
  WHERE user_id IS NOT NULL AND action_type IN ('website_visit', 'order')
), v AS (SELECT user_id, min(ts) AS first_visit_at FROM t WHERE action_type = 'website_visit' AND ts IS NOT NULL GROUP BY user_id),
o AS (
  SELECT v.user_id, v.first_visit_at, min(t.ts) AS first_order_at
  FROM v JOIN t ON t.user_id = v.user_id AND t.action_type = 'order' AND t.ts >= v.first_visit_at
  GROUP BY v.user_id, v.first_visit_at
)
SELECT user_id, first_visit_at, first_order_at,
       CAST((epoch_us(first_order_at) - epoch_us(first_visit_at)) // 1000000 AS BIGINT) AS seconds_to_order
FROM o
