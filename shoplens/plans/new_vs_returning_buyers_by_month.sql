-- Per month, buyers split into first-time and returning buyers.
WITH p AS (SELECT user_id, order_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM order_rows WHERE status = 'placed' AND user_id IS NOT NULL),
act AS (SELECT DISTINCT user_id, date_trunc('month', day) AS month FROM p WHERE day IS NOT NULL),
firsts AS (SELECT user_id, min(month) AS cohort FROM act GROUP BY user_id),
m AS (SELECT a.month, count(*) AS buyers, count(*) FILTER (WHERE f.cohort = a.month) AS new_buyers
      FROM act a JOIN firsts f ON f.user_id = a.user_id GROUP BY a.month)
SELECT strftime(month, '%Y-%m') AS month, CAST(buyers AS BIGINT) AS buyers, CAST(new_buyers AS BIGINT) AS new_buyers,
       CAST(buyers - new_buyers AS BIGINT) AS returning_buyers, CASE WHEN buyers = 0 THEN NULL ELSE CAST(sign(new_buyers) * sign(buyers) * ((abs(new_buyers) * 20000 + abs(buyers)) // (2 * abs(buyers))) AS DOUBLE) / 100 END AS new_share FROM m
