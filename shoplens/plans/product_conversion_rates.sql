-- Per product, distinct visitors and how many of them ordered the same product.
WITH v AS (
  SELECT DISTINCT product_id, user_id FROM user_actions
  WHERE action_type = 'website_visit' AND user_id IS NOT NULL AND product_id IS NOT NULL
), o AS (
  SELECT DISTINCT product_id, user_id FROM user_actions
  WHERE action_type = 'order' AND user_id IS NOT NULL AND product_id IS NOT NULL
), x AS (
  SELECT v.product_id, count(*) AS visitors, count(o.user_id) AS buyers
  FROM v LEFT JOIN o ON o.product_id = v.product_id AND o.user_id = v.user_id
  GROUP BY v.product_id
)
SELECT product_id, CAST(visitors AS BIGINT) AS visitors, CAST(buyers AS BIGINT) AS buyers,
       CAST((buyers * 20000 + visitors) // (2 * visitors) AS DOUBLE) / 100 AS conversion_rate
FROM x
