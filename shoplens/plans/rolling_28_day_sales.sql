-- Per calendar day, its net sales and those of the 28 days ending on it.
WITH {sales_lines}, cal AS (SELECT DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM calendar_days),
d AS (SELECT day, SUM(net) AS s FROM lines WHERE day IS NOT NULL GROUP BY 1),
r AS (
  SELECT cal.day, SUM(d.s) FILTER (WHERE d.day = cal.day) AS today, SUM(d.s) AS rolling
  FROM cal LEFT JOIN d ON d.day BETWEEN cal.day - 27 AND cal.day
  WHERE cal.day IS NOT NULL GROUP BY cal.day
)
SELECT day, CAST(coalesce(CAST(ROUND(today, 2) * 100 AS HUGEINT), 0) AS DOUBLE) / 100 AS daily_sales, CAST(coalesce(CAST(ROUND(rolling, 2) * 100 AS HUGEINT), 0) AS DOUBLE) / 100 AS rolling_28_day_sales FROM r
