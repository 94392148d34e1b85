-- Per category, campaign and non-campaign net sales; offerless rows at full price, two thirds exact.
WITH l AS (
  SELECT p.category, o.campaign_id, CASE f.offer_name WHEN '50%_off' THEN gross * 1.5 WHEN 'Buy_one_get_one_free' THEN gross * 1.5 WHEN '500_off' THEN (gross - 500) * 3 WHEN '25%_discount' THEN gross * 2.25 WHEN 'Buy_two_get_one_free' THEN gross * 2 ELSE gross * 3 END AS net3
  FROM order_rows o JOIN products p ON o.product_id = p.id LEFT JOIN offers f ON o.offer_id = f.id
  CROSS JOIN LATERAL (SELECT CAST(o.quantity AS DECIMAL(10,0)) * p.price AS gross) g
  WHERE o.status = 'placed'
), t AS (
  SELECT category,
         CAST(SUM(net3) FILTER (WHERE campaign_id IS NOT NULL) * 10000 AS HUGEINT) AS cam,
         CAST(SUM(net3) FILTER (WHERE campaign_id IS NULL) * 10000 AS HUGEINT) AS non
  FROM l GROUP BY category
)
SELECT category, CAST(CASE WHEN cam IS NULL THEN 0 ELSE CAST(sign(cam) * ((abs(cam) * 2 + 300) // 600) AS HUGEINT) END AS DOUBLE) / 100 AS campaign_sales, CAST(CASE WHEN non IS NULL THEN 0 ELSE CAST(sign(non) * ((abs(non) * 2 + 300) // 600) AS HUGEINT) END AS DOUBLE) / 100 AS non_campaign_sales FROM t
