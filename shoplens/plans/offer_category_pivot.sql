-- Per category, net sales split by offer kind, rows without a known offer included.
WITH lines AS (
  SELECT o.order_id, o.user_id, o.product_id, o.campaign_id, o.date AS date_text, CASE WHEN regexp_full_match(o.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(o.date, '%Y-%m-%d') AS DATE) END AS day,
         p.category, p.name AS product_name, f.offer_name, g.gross,
         CASE f.offer_name WHEN '50%_off' THEN gross * 0.5 WHEN 'Buy_one_get_one_free' THEN gross * 0.5 WHEN '500_off' THEN gross - 500 WHEN '25%_discount' THEN gross * 0.75 WHEN 'Buy_two_get_one_free' THEN gross * 0.67 ELSE gross END AS net
  FROM order_rows o JOIN products p ON o.product_id = p.id
  LEFT JOIN offers f ON o.offer_id = f.id
  CROSS JOIN LATERAL (SELECT CAST(o.quantity AS DECIMAL(10,0)) * p.price AS gross) g
  WHERE o.status = 'placed'
)
SELECT category,
  CAST(coalesce(CAST(ROUND(SUM(net) FILTER (WHERE offer_name = '50%_off'), 2) * 100 AS HUGEINT), 0) AS DOUBLE) / 100 AS half_off_sales,
  CAST(coalesce(CAST(ROUND(SUM(net) FILTER (WHERE offer_name = 'Buy_one_get_one_free'), 2) * 100 AS HUGEINT), 0) AS DOUBLE) / 100 AS bogo_sales,
  CAST(coalesce(CAST(ROUND(SUM(net) FILTER (WHERE offer_name = '500_off'), 2) * 100 AS HUGEINT), 0) AS DOUBLE) / 100 AS flat_500_sales,
  CAST(coalesce(CAST(ROUND(SUM(net) FILTER (WHERE offer_name = '25%_discount'), 2) * 100 AS HUGEINT), 0) AS DOUBLE) / 100 AS discount_25_sales,
  CAST(coalesce(CAST(ROUND(SUM(net) FILTER (WHERE offer_name = 'Buy_two_get_one_free'), 2) * 100 AS HUGEINT), 0) AS DOUBLE) / 100 AS b2g1_sales,
  CAST(coalesce(CAST(ROUND(SUM(net) FILTER (WHERE offer_name IS NOT NULL AND offer_name NOT IN ('50%_off', 'Buy_one_get_one_free', '500_off', '25%_discount', 'Buy_two_get_one_free')), 2) * 100 AS HUGEINT), 0) AS DOUBLE) / 100 AS other_offer_sales,
  CAST(coalesce(CAST(ROUND(SUM(net) FILTER (WHERE offer_name IS NULL), 2) * 100 AS HUGEINT), 0) AS DOUBLE) / 100 AS no_offer_sales
FROM lines GROUP BY category
