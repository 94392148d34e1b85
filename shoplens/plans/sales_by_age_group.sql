-- Net sales of shoppers per age band (everything outside 18-60 is 60+) and the share.
WITH {sales_lines},
b AS (SELECT s.id, CASE WHEN CASE WHEN CASE WHEN regexp_full_match(s.date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.date_of_birth, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN (20240630 - CAST(replace(s.date_of_birth, '-', '') AS INTEGER)) // 10000 END BETWEEN 18 AND 30 THEN '18-30' WHEN CASE WHEN CASE WHEN regexp_full_match(s.date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.date_of_birth, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN (20240630 - CAST(replace(s.date_of_birth, '-', '') AS INTEGER)) // 10000 END BETWEEN 31 AND 40 THEN '31-40' WHEN CASE WHEN CASE WHEN regexp_full_match(s.date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.date_of_birth, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN (20240630 - CAST(replace(s.date_of_birth, '-', '') AS INTEGER)) // 10000 END BETWEEN 41 AND 50 THEN '41-50' WHEN CASE WHEN CASE WHEN regexp_full_match(s.date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.date_of_birth, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN (20240630 - CAST(replace(s.date_of_birth, '-', '') AS INTEGER)) // 10000 END BETWEEN 51 AND 60 THEN '51-60' WHEN CASE WHEN CASE WHEN regexp_full_match(s.date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.date_of_birth, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN (20240630 - CAST(replace(s.date_of_birth, '-', '') AS INTEGER)) // 10000 END > 60 THEN '60+' ELSE '60+' END AS age_group FROM shoppers s),
t AS (SELECT b.age_group, CAST(ROUND(SUM(net), 2) * 100 AS HUGEINT) AS c FROM lines JOIN b ON lines.user_id = b.id GROUP BY 1),
x AS (SELECT *, SUM(c) OVER () AS total FROM t)
SELECT age_group, CAST(c AS DOUBLE) / 100 AS total_sales, CASE WHEN total = 0 THEN NULL ELSE CAST(sign(c) * sign(total) * ((abs(c) * 20000 + abs(total)) // (2 * abs(total))) AS DOUBLE) / 100 END AS sales_contribution_percentage FROM x
