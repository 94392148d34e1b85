-- Per category, users who carted its products and how many never ordered from it.
WITH r AS (
  SELECT DISTINCT u.user_id, p.category, u.action_type FROM user_actions u JOIN products p ON u.product_id = p.id
  WHERE u.user_id IS NOT NULL AND u.action_type IN ('add_to_cart', 'order')
), carted AS (SELECT DISTINCT user_id, category FROM r WHERE action_type = 'add_to_cart'),
ordered AS (SELECT DISTINCT user_id, category FROM r WHERE action_type = 'order'),
x AS (
  SELECT c.category, count(*) AS carted_users,
         count(*) FILTER (WHERE o.user_id IS NULL) AS abandoned_users
  FROM carted c LEFT JOIN ordered o ON o.user_id = c.user_id AND o.category IS NOT DISTINCT FROM c.category
  GROUP BY c.category
)
SELECT category, CAST(carted_users AS BIGINT) AS carted_users, CAST(abandoned_users AS BIGINT) AS abandoned_users,
       CAST((abandoned_users * 20000 + carted_users) // (2 * carted_users) AS DOUBLE) / 100 AS abandonment_rate
FROM x
