-- A funnel over visit, add to cart and order, by known users.
WITH a AS (
  SELECT DISTINCT user_id, action_type FROM user_actions WHERE user_id IS NOT NULL AND action_type IN ('website_visit', 'add_to_cart', 'order')
),
s1 AS (
  SELECT DISTINCT user_id FROM a WHERE action_type = 'website_visit'
)
, s2 AS (SELECT DISTINCT v.user_id FROM s1 v JOIN a ON a.user_id = v.user_id WHERE a.action_type = 'add_to_cart')
, s3 AS (SELECT DISTINCT v.user_id FROM s2 v JOIN a ON a.user_id = v.user_id WHERE a.action_type = 'order')
, m AS (
  SELECT 1 AS step, 'website_visit' AS action_type, (SELECT count(*) FROM s1) AS users
  UNION ALL SELECT 2 AS step, 'add_to_cart' AS action_type, (SELECT count(*) FROM s2) AS users
  UNION ALL SELECT 3 AS step, 'order' AS action_type, (SELECT count(*) FROM s3) AS users
)
, x AS (SELECT *, lag(users) OVER (ORDER BY step) AS prev FROM m)
SELECT CAST(step AS INTEGER) AS step_number, action_type, CAST(users AS BIGINT) AS users, CAST(prev AS BIGINT) AS prev_step_users,
       CASE WHEN prev > 0 THEN CAST(((prev - users) * 20000 + prev) // (2 * prev) AS DOUBLE) / 100 END AS drop_percentage
FROM x ORDER BY step
