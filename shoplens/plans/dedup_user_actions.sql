-- One row per action: its delivery with the smallest arrival time.
SELECT action_id, user_id, action_type, action_timestamp, product_id, campaign_id, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY received_at) AS rn FROM user_actions) WHERE rn = 1
