-- Carts that no order had closed 24 hours after they were opened, as far as the latest arrival reaches.
WITH v AS (
  SELECT DISTINCT user_id, product_id, action_type,
         CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
              THEN TRY_CAST(action_timestamp AS TIMESTAMP) END AS ts
  FROM user_actions WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
closed AS (
  SELECT a.user_id, a.product_id, a.ts, min(o.ts) AS closed_at
  FROM v a LEFT JOIN v o ON o.action_type = 'order' AND o.user_id = a.user_id AND o.product_id = a.product_id AND o.ts >= a.ts
  WHERE a.action_type = 'add_to_cart' AND a.ts IS NOT NULL GROUP BY ALL),
carts AS (SELECT user_id, product_id, closed_at, min(ts) AS opened_at FROM closed GROUP BY ALL)
SELECT user_id, product_id, opened_at, opened_at + INTERVAL 24 HOUR AS remind_at FROM carts
WHERE (closed_at IS NULL OR closed_at > opened_at + INTERVAL 24 HOUR)
  AND opened_at + INTERVAL 24 HOUR <= (SELECT max(CAST(received_at AS TIMESTAMP)) FROM user_actions)
