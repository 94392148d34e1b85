-- Per campaign, distinct visits and visitors it brought and the first visit time.
SELECT campaign_id, CAST(count(DISTINCT action_id) AS BIGINT) AS visits, CAST(count(DISTINCT user_id) AS BIGINT) AS visitors,
       min(CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(action_timestamp AS TIMESTAMP) END) AS first_visit_at
FROM user_actions WHERE action_type = 'website_visit' AND campaign_id IS NOT NULL GROUP BY campaign_id
