-- Net sales of shoppers per gender, the share and distinct buyers.
WITH {sales_lines},
t AS (SELECT s.gender, CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS c, count(DISTINCT lines.user_id) AS buyers
      FROM lines JOIN shoppers s ON lines.user_id = s.id GROUP BY 1),
x AS (SELECT *, SUM(c) OVER () AS total FROM t)
SELECT gender, CAST(c AS DOUBLE) / 100 AS total_sales, CASE WHEN total = 0 THEN NULL ELSE CAST(sign(c) * sign(total) * ((abs(c) * 20000 + abs(total)) // (2 * abs(total))) AS DOUBLE) / 100 END AS sales_share, CAST(buyers AS BIGINT) AS buyers FROM x
