-- Each shopper's age on 2024-06-30 and both age bands.
WITH a AS (SELECT s.id, CASE WHEN CASE WHEN regexp_full_match(s.date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s.date_of_birth, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN (20240630 - CAST(replace(s.date_of_birth, '-', '') AS INTEGER)) // 10000 END AS age FROM shoppers s)
SELECT id, CAST(age AS INTEGER) AS age, CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 40 THEN '31-40' WHEN age BETWEEN 41 AND 50 THEN '41-50' WHEN age BETWEEN 51 AND 60 THEN '51-60' WHEN age > 60 THEN '60+' ELSE NULL END AS age_group, CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 40 THEN '31-40' WHEN age BETWEEN 41 AND 50 THEN '41-50' WHEN age BETWEEN 51 AND 60 THEN '51-60' WHEN age > 60 THEN '60+' ELSE '60+' END AS sales_age_group FROM a
