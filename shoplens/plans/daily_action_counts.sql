-- Per day and action type, distinct actions and distinct users.
WITH a AS (SELECT action_id, user_id, action_type, CAST(CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(action_timestamp AS TIMESTAMP) END AS DATE) AS day FROM user_actions)
SELECT day, action_type, CAST(count(DISTINCT action_id) AS BIGINT) AS actions, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM a WHERE day IS NOT NULL GROUP BY day, action_type
