-- Each listed value's rows under a label, against all rows under it.
WITH tagged AS (
  SELECT 'order_rows' AS source, CASE WHEN campaign_id IS NULL THEN 'Non Campaign' ELSE 'Campaign' END AS campaign_type, status AS value FROM order_rows
  UNION ALL
  SELECT 'user_actions', CASE WHEN campaign_id IS NULL THEN 'Non_Campaign' ELSE 'Campaign' END, action_type FROM user_actions
), listed(source, value) AS (
  VALUES ('order_rows', 'placed'), ('order_rows', 'cancelled'), ('order_rows', 'returned'), ('user_actions', 'website_visit'),
         ('user_actions', 'click'), ('user_actions', 'add_to_cart'), ('user_actions', 'order')
), label AS (SELECT source, campaign_type, count(*) AS n FROM tagged GROUP BY ALL)
SELECT l.source, l.campaign_type, v.value, count(t.value) AS value_rows, round(CAST(100 * count(t.value) AS DECIMAL(30, 6)) / any_value(l.n), 2) AS percentage
FROM label l JOIN listed v USING (source)
LEFT JOIN tagged t ON t.source = l.source AND t.campaign_type = l.campaign_type AND t.value = v.value
GROUP BY l.source, l.campaign_type, v.value
