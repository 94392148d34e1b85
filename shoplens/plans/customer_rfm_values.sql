-- Per buyer, days since the last placed order, distinct orders and net sales.
WITH r AS (SELECT user_id, order_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM order_rows WHERE status = 'placed' AND user_id IS NOT NULL),
b AS (SELECT user_id, CAST(DATE '2024-12-31' - max(day) AS INTEGER) AS recency_days, count(DISTINCT order_id) AS frequency
      FROM r WHERE day IS NOT NULL GROUP BY user_id),
lines AS (
  SELECT o.order_id, o.user_id, o.product_id, o.campaign_id, o.date AS date_text, CASE WHEN regexp_full_match(o.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(o.date, '%Y-%m-%d') AS DATE) END AS day,
         p.category, p.name AS product_name, f.offer_name, g.gross,
         CASE f.offer_name WHEN '50%_off' THEN gross * 0.5 WHEN 'Buy_one_get_one_free' THEN gross * 0.5 WHEN '500_off' THEN gross - 500 WHEN '25%_discount' THEN gross * 0.75 WHEN 'Buy_two_get_one_free' THEN gross * 0.67 ELSE gross END AS net
  FROM order_rows o JOIN products p ON o.product_id = p.id
  JOIN offers f ON o.offer_id = f.id
  CROSS JOIN LATERAL (SELECT CAST(o.quantity AS DECIMAL(10,0)) * p.price AS gross) g
  WHERE o.status = 'placed' AND o.user_id IS NOT NULL
),
n AS (SELECT user_id, CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS c FROM lines WHERE day IS NOT NULL GROUP BY 1)
SELECT b.user_id, b.recency_days, CAST(b.frequency AS BIGINT) AS frequency, CAST(coalesce(n.c, 0) AS DOUBLE) / 100 AS monetary
FROM b LEFT JOIN n ON n.user_id = b.user_id
