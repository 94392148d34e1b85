-- Buyers by month of first placed order and how many are active each later month.
WITH p AS (SELECT user_id, order_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM order_rows WHERE status = 'placed' AND user_id IS NOT NULL),
act AS (SELECT DISTINCT user_id, date_trunc('month', day) AS month FROM p WHERE day IS NOT NULL),
firsts AS (SELECT user_id, min(month) AS cohort FROM act GROUP BY user_id),
c AS (SELECT f.cohort, CAST(datediff('month', f.cohort, a.month) AS INTEGER) AS months_since, count(*) AS active_users
      FROM act a JOIN firsts f ON f.user_id = a.user_id GROUP BY 1, 2),
s AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, c.months_since, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(c.active_users AS BIGINT) AS active_users, CASE WHEN s.cohort_size = 0 THEN NULL ELSE CAST(sign(c.active_users) * sign(s.cohort_size) * ((abs(c.active_users) * 20000 + abs(s.cohort_size)) // (2 * abs(s.cohort_size))) AS DOUBLE) / 100 END AS retention_rate
FROM c JOIN s ON s.cohort = c.cohort
