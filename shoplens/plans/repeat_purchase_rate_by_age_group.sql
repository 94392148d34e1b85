-- Per age band, buyers and the share who placed orders on two or more days.
WITH p AS (SELECT user_id, order_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM order_rows WHERE status = 'placed' AND user_id IS NOT NULL),
u AS (SELECT p.user_id, count(DISTINCT p.day) AS days FROM p JOIN shoppers s ON s.id = p.user_id WHERE p.day IS NOT NULL GROUP BY p.user_id),
g AS (SELECT CASE WHEN CASE WHEN CASE WHEN regexp_full_match(s.date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.date_of_birth, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN (20240630 - CAST(replace(s.date_of_birth, '-', '') AS INTEGER)) // 10000 END BETWEEN 18 AND 30 THEN '18-30' WHEN CASE WHEN CASE WHEN regexp_full_match(s.date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.date_of_birth, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN (20240630 - CAST(replace(s.date_of_birth, '-', '') AS INTEGER)) // 10000 END BETWEEN 31 AND 40 THEN '31-40' WHEN CASE WHEN CASE WHEN regexp_full_match(s.date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.date_of_birth, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN (20240630 - CAST(replace(s.date_of_birth, '-', '') AS INTEGER)) // 10000 END BETWEEN 41 AND 50 THEN '41-50' WHEN CASE WHEN CASE WHEN regexp_full_match(s.date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.date_of_birth, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN (20240630 - CAST(replace(s.date_of_birth, '-', '') AS INTEGER)) // 10000 END BETWEEN 51 AND 60 THEN '51-60' WHEN CASE WHEN CASE WHEN regexp_full_match(s.date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.date_of_birth, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN (20240630 - CAST(replace(s.date_of_birth, '-', '') AS INTEGER)) // 10000 END > 60 THEN '60+' ELSE NULL END AS age_group, u.days FROM u JOIN shoppers s ON s.id = u.user_id),
m AS (SELECT age_group, count(*) AS buyers, count(*) FILTER (WHERE days >= 2) AS repeat_buyers FROM g GROUP BY age_group)
SELECT age_group, CAST(buyers AS BIGINT) AS buyers, CAST(repeat_buyers AS BIGINT) AS repeat_buyers,
       CASE WHEN buyers = 0 THEN NULL ELSE CAST(sign(repeat_buyers) * sign(buyers) * ((abs(repeat_buyers) * 20000 + abs(buyers)) // (2 * abs(buyers))) AS DOUBLE) / 100 END AS repeat_rate FROM m
