-- Browsing sessions per user over rows with a user and a valid time, one per action;
-- a new session starts after 30 minutes without activity.
WITH v AS (
  SELECT user_id, action_id, action_type, received_at, CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(action_timestamp AS TIMESTAMP) END AS ts,
  FROM user_actions WHERE user_id IS NOT NULL
), f AS (SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY received_at) AS rn FROM v WHERE ts IS NOT NULL),
a AS (SELECT * FROM f WHERE rn = 1),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, action_id) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, action_id) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
      FROM a),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, action_id ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(DISTINCT action_id) AS BIGINT) AS actions,
       bool_or(action_type = 'order') AS reached_order
FROM s GROUP BY user_id, session
