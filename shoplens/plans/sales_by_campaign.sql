-- Net sales with and without a campaign and each side's share.
WITH {sales_lines},
t AS (SELECT CASE WHEN campaign_id IS NOT NULL THEN 'Campaign' ELSE 'Non Campaign' END AS campaign_type, CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS c FROM lines GROUP BY 1),
x AS (SELECT *, SUM(c) OVER () AS total FROM t)
SELECT campaign_type, CAST(c AS DOUBLE) / 100 AS total_sales, CASE WHEN total = 0 THEN NULL ELSE CAST(sign(c) * sign(total) * ((abs(c) * 20000 + abs(total)) // (2 * abs(total))) AS DOUBLE) / 100 END AS percentage_sales
FROM x
