-- The shopping funnel where each step happens no earlier than the previous step.
WITH a AS (
  SELECT user_id, action_type, CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(action_timestamp AS TIMESTAMP) END AS ts FROM user_actions
  WHERE user_id IS NOT NULL AND action_type IN ('website_visit', 'click', 'add_to_cart', 'order')
), t AS (SELECT * FROM a WHERE ts IS NOT NULL),
s1 AS (SELECT user_id, min(ts) AS t FROM t WHERE action_type = 'website_visit' GROUP BY user_id),
s2 AS (SELECT s.user_id, min(t.ts) AS t FROM s1 s JOIN t ON t.user_id = s.user_id AND t.action_type = 'click' AND t.ts >= s.t GROUP BY s.user_id),
s3 AS (SELECT s.user_id, min(t.ts) AS t FROM s2 s JOIN t ON t.user_id = s.user_id AND t.action_type = 'add_to_cart' AND t.ts >= s.t GROUP BY s.user_id),
s4 AS (SELECT s.user_id, min(t.ts) AS t FROM s3 s JOIN t ON t.user_id = s.user_id AND t.action_type = 'order' AND t.ts >= s.t GROUP BY s.user_id),
m AS (
  SELECT 1 AS step, 'website_visit' AS action_type, (SELECT count(*) FROM s1) AS users
  UNION ALL SELECT 2, 'click', (SELECT count(*) FROM s2)
  UNION ALL SELECT 3, 'order_cart', (SELECT count(*) FROM s3)
  UNION ALL SELECT 4, 'order_placed', (SELECT count(*) FROM s4)
), x AS (SELECT *, lag(users) OVER (ORDER BY step) AS prev FROM m)
SELECT action_type, CAST(users AS BIGINT) AS users, CAST(prev AS BIGINT) AS prev_step_users,
       CASE WHEN prev > 0 THEN CAST(((prev - users) * 20000 + prev) // (2 * prev) AS DOUBLE) / 100 END AS drop_percentage
FROM x ORDER BY step
