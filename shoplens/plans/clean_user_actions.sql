-- Actions with event times retyped to UTC timestamps; every raw row kept.
SELECT action_id, user_id, action_type, CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(action_timestamp AS TIMESTAMP) END AS action_timestamp, product_id, campaign_id, received_at FROM user_actions
