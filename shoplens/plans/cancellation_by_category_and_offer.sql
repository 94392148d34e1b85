-- Per category and offer name, rows, cancelled rows and the percent cancelled.
WITH m AS (SELECT p.category, f.offer_name, count(*) AS n, count(*) FILTER (WHERE o.status = 'cancelled') AS c
           FROM order_rows o JOIN products p ON o.product_id = p.id LEFT JOIN offers f ON o.offer_id = f.id
           GROUP BY p.category, f.offer_name)
SELECT category, offer_name, CAST(n AS BIGINT) AS order_rows, CAST(c AS BIGINT) AS cancelled_rows, CASE WHEN n = 0 THEN NULL ELSE CAST(sign(c) * sign(n) * ((abs(c) * 20000 + abs(n)) // (2 * abs(n))) AS DOUBLE) / 100 END AS cancel_rate FROM m
