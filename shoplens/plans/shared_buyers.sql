-- Buyers that each two campaigns, categories or months have in common, counted exactly.
WITH rows AS (SELECT * FROM order_rows WHERE status = 'placed' AND user_id IS NOT NULL),
members AS (
  SELECT 'campaign' AS kind, CAST(campaign_id AS VARCHAR) AS name, user_id FROM rows WHERE campaign_id IS NOT NULL
  UNION SELECT 'category', p.category, user_id FROM rows JOIN products p ON product_id = p.id WHERE p.category IS NOT NULL
  UNION SELECT 'month', strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m'), user_id FROM rows
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
),
groups AS (SELECT DISTINCT kind, name FROM members),
shared AS (SELECT a.kind AS k1, a.name AS n1, b.kind AS k2, b.name AS n2, count(*) AS n
           FROM members a JOIN members b ON a.user_id = b.user_id AND (a.kind, a.name) < (b.kind, b.name) GROUP BY ALL)
SELECT a.kind AS first_kind, a.name AS first_group, b.kind AS second_kind, b.name AS second_group,
       CAST(coalesce(n, 0) AS DOUBLE) AS shared_buyers_estimate
FROM groups a JOIN groups b ON (a.kind, a.name) < (b.kind, b.name)
LEFT JOIN shared ON k1 = a.kind AND n1 = a.name AND k2 = b.kind AND n2 = b.name
