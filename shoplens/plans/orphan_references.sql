-- Per foreign key, non-NULL rows, rows whose id is missing from the dimension, and distinct such ids.
WITH r AS (
  SELECT 'order_rows' AS table_name, 'user_id' AS column_name, 'shoppers' AS referenced_table, count(f.user_id) AS non_null_rows,
       count(f.user_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shoppers x WHERE x.id = f.user_id)) AS orphan_rows,
       count(DISTINCT f.user_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shoppers x WHERE x.id = f.user_id)) AS orphan_values FROM order_rows f
  UNION ALL SELECT 'order_rows' AS table_name, 'product_id' AS column_name, 'products' AS referenced_table, count(f.product_id) AS non_null_rows,
       count(f.product_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products x WHERE x.id = f.product_id)) AS orphan_rows,
       count(DISTINCT f.product_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products x WHERE x.id = f.product_id)) AS orphan_values FROM order_rows f
  UNION ALL SELECT 'order_rows' AS table_name, 'offer_id' AS column_name, 'offers' AS referenced_table, count(f.offer_id) AS non_null_rows,
       count(f.offer_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM offers x WHERE x.id = f.offer_id)) AS orphan_rows,
       count(DISTINCT f.offer_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM offers x WHERE x.id = f.offer_id)) AS orphan_values FROM order_rows f
  UNION ALL SELECT 'order_rows' AS table_name, 'campaign_id' AS column_name, 'campaigns' AS referenced_table, count(f.campaign_id) AS non_null_rows,
       count(f.campaign_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM campaigns x WHERE x.id = f.campaign_id)) AS orphan_rows,
       count(DISTINCT f.campaign_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM campaigns x WHERE x.id = f.campaign_id)) AS orphan_values FROM order_rows f
  UNION ALL SELECT 'user_actions' AS table_name, 'user_id' AS column_name, 'shoppers' AS referenced_table, count(f.user_id) AS non_null_rows,
       count(f.user_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shoppers x WHERE x.id = f.user_id)) AS orphan_rows,
       count(DISTINCT f.user_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shoppers x WHERE x.id = f.user_id)) AS orphan_values FROM user_actions f
  UNION ALL SELECT 'user_actions' AS table_name, 'product_id' AS column_name, 'products' AS referenced_table, count(f.product_id) AS non_null_rows,
       count(f.product_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products x WHERE x.id = f.product_id)) AS orphan_rows,
       count(DISTINCT f.product_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products x WHERE x.id = f.product_id)) AS orphan_values FROM user_actions f
  UNION ALL SELECT 'user_actions' AS table_name, 'campaign_id' AS column_name, 'campaigns' AS referenced_table, count(f.campaign_id) AS non_null_rows,
       count(f.campaign_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM campaigns x WHERE x.id = f.campaign_id)) AS orphan_rows,
       count(DISTINCT f.campaign_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM campaigns x WHERE x.id = f.campaign_id)) AS orphan_values FROM user_actions f
)
SELECT table_name, column_name, referenced_table, CAST(non_null_rows AS BIGINT) AS non_null_rows,
       CAST(orphan_rows AS BIGINT) AS orphan_rows, CAST(orphan_values AS BIGINT) AS orphan_values FROM r
