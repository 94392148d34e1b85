-- Products in the cart of a known shopper that were not ordered at or after the last add_to_cart.
WITH a AS (
  SELECT user_id, product_id, action_type, CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(action_timestamp AS TIMESTAMP) END AS ts
  FROM user_actions WHERE user_id IN (SELECT id FROM shoppers)
), c AS (SELECT user_id, product_id, max(ts) AS carted_at FROM a WHERE action_type = 'add_to_cart' AND ts IS NOT NULL GROUP BY ALL)
SELECT c.user_id, c.product_id, c.carted_at, p.name AS product_name, p.price
FROM c JOIN products p ON p.id = c.product_id
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.action_type = 'order' AND a.user_id = c.user_id AND a.product_id = c.product_id AND a.ts >= c.carted_at)
