-- Per campaign, net sales inside and outside its date window, and its buyers.
WITH {sales_lines},
c AS (SELECT id, campaign_name, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s, CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e FROM campaigns),
j AS (
  SELECT c.id, lines.user_id, lines.net,
         lines.day IS NOT NULL AND (c.s IS NULL OR lines.day >= c.s) AND (c.e IS NULL OR lines.day <= c.e) AS inside
  FROM lines JOIN c ON lines.campaign_id = c.id
), t AS (
  SELECT id, CAST(ROUND(SUM(net) FILTER (WHERE inside), 2) * 100 AS HUGEINT) AS i, CAST(ROUND(SUM(net) FILTER (WHERE NOT inside), 2) * 100 AS HUGEINT) AS o,
         count(DISTINCT user_id) AS buyers FROM j GROUP BY id
)
SELECT c.id AS campaign_id, c.campaign_name, CAST(coalesce(t.i, 0) AS DOUBLE) / 100 AS in_window_sales,
       CAST(coalesce(t.o, 0) AS DOUBLE) / 100 AS out_window_sales, CAST(coalesce(t.buyers, 0) AS BIGINT) AS buyers
FROM c LEFT JOIN t ON t.id = c.id
