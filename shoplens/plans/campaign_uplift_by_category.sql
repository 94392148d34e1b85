-- Net sales per campaign and category during the campaign and in the equally long time before it.
WITH {sales_lines},
c AS (
  SELECT id, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e
  FROM campaigns
), t AS (
  SELECT c.id, lines.category, CAST(coalesce(ROUND(SUM(net) FILTER (WHERE day >= s), 2), 0) * 100 AS HUGEINT) AS w,
         CAST(coalesce(ROUND(SUM(net) FILTER (WHERE day < s), 2), 0) * 100 AS HUGEINT) AS b
  FROM c JOIN lines ON s <= e AND lines.day BETWEEN s - CAST(e - s + 1 AS INTEGER) AND e GROUP BY ALL
)
SELECT id AS campaign_id, category, CAST(w AS DOUBLE) / 100 AS window_sales, CAST(b AS DOUBLE) / 100 AS before_sales,
       CASE WHEN b > 0 THEN CAST(sign(w - b) * ((abs(w - b) * 20000 + b) // (2 * b)) AS DOUBLE) / 100 END AS uplift_percentage
FROM t
