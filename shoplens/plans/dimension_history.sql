-- Versions of shoppers and products: runs of loads that follow each other and hold an id with the same values.
WITH l AS (
  SELECT DISTINCT 'shoppers' AS table_name, id, CAST(loaded_at AS TIMESTAMP) AS loaded, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS category,
         CAST(NULL AS DECIMAL(12,2)) AS price, gender, date_of_birth FROM shopper_loads
  UNION ALL
  SELECT DISTINCT 'products', id, CAST(loaded_at AS TIMESTAMP), name, category, price, NULL, NULL FROM product_loads),
t AS (SELECT table_name, loaded, row_number() OVER w AS k, lead(loaded) OVER w AS next_at FROM (SELECT DISTINCT table_name, loaded FROM l)
      WINDOW w AS (PARTITION BY table_name ORDER BY loaded)),
-- Within equal values, k minus the row's place stays the same as long as no load is missing.
g AS (SELECT l.*, t.k, t.next_at, t.k - row_number() OVER (PARTITION BY l.table_name, id, name, category, price, gender, date_of_birth ORDER BY t.k) AS run
      FROM l JOIN t USING (table_name, loaded))
SELECT table_name, id, min(loaded) AS valid_from, arg_max(struct_pack(v := next_at), k).v AS valid_to, name, category, price, gender, date_of_birth
FROM g GROUP BY table_name, id, name, category, price, gender, date_of_birth, run
