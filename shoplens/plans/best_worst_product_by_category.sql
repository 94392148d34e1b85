-- Per category, the product names with the highest and the lowest net sales.
WITH {sales_lines},
t AS (SELECT category, product_name, CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS c FROM lines GROUP BY 1, 2),
hi AS (SELECT category, product_name, row_number() OVER (PARTITION BY category ORDER BY c DESC NULLS LAST, product_name ASC NULLS FIRST) AS rn FROM t),
lo AS (SELECT category, product_name, row_number() OVER (PARTITION BY category ORDER BY c ASC NULLS FIRST, product_name ASC NULLS FIRST) AS rn FROM t)
SELECT hi.category, hi.product_name AS most_sales_product, lo.product_name AS least_sales_product
FROM hi JOIN lo ON hi.category IS NOT DISTINCT FROM lo.category AND lo.rn = 1 WHERE hi.rn = 1
