-- Per hour of event time and action type: actions and users of the rows that arrived within two hours.
WITH v AS (
  SELECT action_id, user_id, action_type, CAST(received_at AS TIMESTAMP) AS received_at,
         CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
              THEN TRY_CAST(action_timestamp AS TIMESTAMP) END AS ts
  FROM user_actions)
SELECT date_trunc('hour', ts) AS window_start, action_type, count(DISTINCT action_id) AS actions, count(DISTINCT user_id) AS users
FROM v WHERE received_at <= ts + INTERVAL 2 HOUR GROUP BY ALL
