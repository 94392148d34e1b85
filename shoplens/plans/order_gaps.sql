-- Each placed row of a known user with a valid day, the previous row's day and the gap.
WITH p AS (SELECT user_id, order_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM order_rows WHERE status = 'placed' AND user_id IS NOT NULL),
r AS (SELECT user_id, day, lag(day) OVER (PARTITION BY user_id ORDER BY day) AS prev_day FROM p WHERE day IS NOT NULL)
SELECT user_id, day, prev_day, CAST(day - prev_day AS INTEGER) AS gap_days FROM r
