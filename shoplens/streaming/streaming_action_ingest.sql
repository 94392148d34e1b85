-- The ingested log: one row per action, its earliest-received delivery, times parsed.
WITH f AS (SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY received_at) AS rn FROM user_actions)
SELECT action_id, user_id, action_type, CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(action_timestamp AS TIMESTAMP) END AS action_timestamp,
       CAST(CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(action_timestamp AS TIMESTAMP) END AS DATE) AS event_day, product_id, campaign_id, received_at
FROM f WHERE rn = 1
