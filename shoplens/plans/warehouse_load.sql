-- Rows read and loaded per table, loaded rows with a text that is no valid day or time, and with an unknown id.
WITH a AS (SELECT DISTINCT ON (action_id) * FROM user_actions ORDER BY action_id, received_at),
bad_day AS (SELECT d, d IS NOT NULL AND NOT coalesce(regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL, false) AS bad
            FROM (SELECT start_date AS d FROM campaigns UNION SELECT end_date FROM campaigns UNION SELECT date FROM calendar_days
                  UNION SELECT date_of_birth FROM shoppers UNION SELECT date FROM order_rows)),
wrong AS (SELECT d FROM bad_day WHERE bad)
SELECT 'offers' AS table_name, count(*) AS rows_read, count(*) AS loaded_rows, 0 AS unparsable_rows, 0 AS orphan_rows FROM offers
UNION ALL SELECT 'campaigns', count(*), count(*), count(*) FILTER (WHERE coalesce(start_date IN (FROM wrong), false) OR coalesce(end_date IN (FROM wrong), false)), 0 FROM campaigns
UNION ALL SELECT 'calendar_days', count(*), count(*), count(*) FILTER (WHERE date IN (FROM wrong)), 0 FROM calendar_days
UNION ALL SELECT 'shoppers', count(*), count(*), count(*) FILTER (WHERE date_of_birth IN (FROM wrong)), 0 FROM shoppers
UNION ALL SELECT 'products', count(*), count(*), 0, 0 FROM products
UNION ALL SELECT 'order_rows', count(*), count(*), count(*) FILTER (WHERE date IN (FROM wrong)),
  count(*) FILTER (WHERE coalesce(user_id NOT IN (SELECT id FROM shoppers), false) OR coalesce(product_id NOT IN (SELECT id FROM products), false)
                      OR coalesce(offer_id NOT IN (SELECT id FROM offers), false) OR coalesce(campaign_id NOT IN (SELECT id FROM campaigns), false)) FROM order_rows
UNION ALL SELECT 'user_actions', (SELECT count(*) FROM user_actions), count(*),
  count(*) FILTER (WHERE action_timestamp IS NOT NULL AND NOT coalesce(regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND TRY_CAST(action_timestamp AS TIMESTAMP) IS NOT NULL, false)),
  count(*) FILTER (WHERE coalesce(user_id NOT IN (SELECT id FROM shoppers), false) OR coalesce(product_id NOT IN (SELECT id FROM products), false)
                      OR coalesce(campaign_id NOT IN (SELECT id FROM campaigns), false)) FROM a
