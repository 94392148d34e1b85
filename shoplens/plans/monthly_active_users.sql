-- Per month, distinct active users, visitors and users with an order action.
WITH a AS (SELECT user_id, action_type, strftime(CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(action_timestamp AS TIMESTAMP) END, '%Y-%m') AS month FROM user_actions WHERE user_id IS NOT NULL)
SELECT month, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 'website_visit') AS BIGINT) AS visitors,
       CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 'order') AS BIGINT) AS buyers
FROM a WHERE month IS NOT NULL GROUP BY month
