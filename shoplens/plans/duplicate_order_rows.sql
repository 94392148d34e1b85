-- Order rows occurring more than once with identical values in every column.
SELECT order_id, user_id, product_id, date, quantity, status, offer_id, campaign_id, CAST(count(*) AS BIGINT) AS copies
FROM order_rows GROUP BY ALL HAVING count(*) > 1
