-- Sessions and users per path of action types; a session ends after 30 minutes without an action.
WITH f AS (SELECT DISTINCT ON (action_id) * FROM user_actions ORDER BY action_id, received_at),
v AS (
  SELECT user_id, action_id, action_type, CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(action_timestamp AS TIMESTAMP) END AS ts
  FROM f WHERE user_id IS NOT NULL
), g AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS starts, lag(action_type) OVER w AS before
  FROM v WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, action_id)
), n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY ts, action_id ROWS UNBOUNDED PRECEDING) AS session FROM g),
p AS (
  SELECT user_id, string_agg(action_type, ' > ' ORDER BY ts, action_id) AS path
  FROM n WHERE starts OR action_type <> before GROUP BY user_id, session
), c AS (SELECT path, count(*) AS sessions, count(DISTINCT user_id) AS users FROM p GROUP BY path)
SELECT *, CAST((20000 * sessions + sum(sessions) OVER ()) // (2 * sum(sessions) OVER ()) AS DOUBLE) / 100 AS session_share FROM c
