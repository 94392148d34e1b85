-- Per month, net sales, distinct orders and net sales per order.
WITH {sales_lines}, cal AS (SELECT DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM calendar_days),
t AS (SELECT strftime(lines.day, '%Y-%m') AS month, CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS c, count(DISTINCT order_id) AS orders
      FROM lines JOIN cal ON lines.day = cal.day GROUP BY 1)
SELECT month, CAST(c AS DOUBLE) / 100 AS net_sales, CAST(orders AS BIGINT) AS orders,
       CAST(sign(c) * ((abs(c) * 2 + orders) // (2 * orders)) AS DOUBLE) / 100 AS avg_order_value FROM t
