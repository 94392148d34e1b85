-- One profile row per shopper: placed rows, orders, first and last day, cancellations, net sales.
WITH {sales_lines},
n AS (SELECT user_id, CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS c FROM lines GROUP BY 1),
a AS (
  SELECT user_id, count(*) FILTER (WHERE status = 'placed') AS placed_rows,
         count(DISTINCT order_id) FILTER (WHERE status = 'placed') AS orders,
         min(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) FILTER (WHERE status = 'placed') AS first_order_day,
         max(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) FILTER (WHERE status = 'placed') AS last_order_day,
         count(*) FILTER (WHERE status = 'cancelled') AS cancelled_rows
  FROM order_rows GROUP BY user_id
)
SELECT s.id AS user_id, CAST(coalesce(a.placed_rows, 0) AS BIGINT) AS placed_rows, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
       a.first_order_day, a.last_order_day, CAST(coalesce(a.cancelled_rows, 0) AS BIGINT) AS cancelled_rows,
       CAST(coalesce(n.c, 0) AS DOUBLE) / 100 AS net_sales
FROM shoppers s LEFT JOIN a ON a.user_id = s.id LEFT JOIN n ON n.user_id = s.id
