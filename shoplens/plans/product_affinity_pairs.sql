-- The ten partners of each product with the highest lift, of those in five common orders or more.
WITH m AS (SELECT DISTINCT order_id, product_id FROM order_rows),
n AS (SELECT count(DISTINCT order_id) AS n FROM m),
s AS (SELECT product_id, count(*) AS orders FROM m GROUP BY 1),
p AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS pair_orders
  FROM m a JOIN m b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL HAVING count(*) >= 5
), r AS (
  SELECT p.*, x.orders AS x, y.orders AS y, row_number() OVER (PARTITION BY p.product_id
           ORDER BY p.pair_orders / y.orders DESC, p.pair_orders DESC, p.other_product_id) AS pair_rank
  FROM p JOIN s x ON x.product_id = p.product_id JOIN s y ON y.product_id = p.other_product_id
)
SELECT product_id, pair_rank, other_product_id, pair_orders, pair_orders / n AS support, CAST(pair_orders AS DOUBLE) * n / (CAST(x AS DOUBLE) * y) AS lift
FROM r, n WHERE pair_rank <= 10
