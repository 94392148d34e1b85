-- Order rows with the day text retyped to a DATE; every raw row kept.
SELECT order_id, user_id, product_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, quantity, status, offer_id, campaign_id FROM order_rows
