-- Rates over users with 95 % margins, from each user's deviation from the common rate.
WITH {sales_lines},
seen AS (SELECT DISTINCT user_id, action_type FROM user_actions WHERE user_id IS NOT NULL),
s1 AS (SELECT user_id FROM seen WHERE action_type = 'website_visit'),
s2 AS (SELECT user_id FROM s1 SEMI JOIN (SELECT user_id FROM seen WHERE action_type = 'click') USING (user_id)),
s3 AS (SELECT user_id FROM s2 SEMI JOIN (SELECT user_id FROM seen WHERE action_type = 'add_to_cart') USING (user_id)),
s4 AS (SELECT user_id FROM s3 SEMI JOIN (SELECT user_id FROM seen WHERE action_type = 'order') USING (user_id)),
pairs AS (
  SELECT 'click' AS rate_name, CASE WHEN s2.user_id IS NULL THEN 0.0 ELSE 1.0 END::DOUBLE AS y, 1.0::DOUBLE AS x FROM s1 LEFT JOIN s2 USING (user_id)
  UNION ALL SELECT 'order_cart', CASE WHEN s3.user_id IS NULL THEN 0.0 ELSE 1.0 END, 1.0 FROM s2 LEFT JOIN s3 USING (user_id)
  UNION ALL SELECT 'order_placed', CASE WHEN s4.user_id IS NULL THEN 0.0 ELSE 1.0 END, 1.0 FROM s3 LEFT JOIN s4 USING (user_id)
  UNION ALL SELECT 'campaign_sales', coalesce(SUM(net) FILTER (WHERE campaign_id IS NOT NULL), 0), coalesce(SUM(net), 0) FROM lines WHERE user_id IS NOT NULL GROUP BY user_id
),
names AS (SELECT unnest(['click', 'order_cart', 'order_placed', 'campaign_sales']) AS rate_name),
rates AS (SELECT rate_name, SUM(x) AS whole, CASE WHEN SUM(x) <> 0 THEN SUM(y) / SUM(x) END AS rate FROM pairs GROUP BY 1),
margins AS (SELECT rate_name, 1.96 * sqrt(SUM((y - rate * x) * (y - rate * x))) / abs(any_value(whole)) AS e FROM pairs JOIN rates USING (rate_name) GROUP BY 1)
SELECT rate_name, rate, rate - e AS lower, rate + e AS upper
FROM names LEFT JOIN rates USING (rate_name) LEFT JOIN margins USING (rate_name)
