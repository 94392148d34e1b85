-- Orders with a visit of the same user through a campaign at most seven days before, by first deliveries.
WITH f AS (SELECT * FROM user_actions QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY received_at) = 1),
v AS (
  SELECT *, CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                 THEN TRY_CAST(action_timestamp AS TIMESTAMP) END AS ts
  FROM f WHERE user_id IS NOT NULL)
SELECT o.action_id AS order_action_id, c.campaign_id, o.user_id, o.ts AS ordered_at, max(c.ts) AS visited_at
FROM v o JOIN v c ON c.user_id = o.user_id AND c.ts BETWEEN o.ts - INTERVAL 168 HOUR AND o.ts
WHERE o.action_type = 'order' AND c.action_type = 'website_visit' AND c.campaign_id IS NOT NULL
GROUP BY ALL
