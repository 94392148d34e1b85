-- Per day, combinations of user and product in the order actions, in the order rows, or in both.
WITH l AS (
  SELECT DISTINCT user_id, product_id, CAST(CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(action_timestamp AS TIMESTAMP) END AS DATE) AS day
  FROM user_actions WHERE action_type = 'order'
), b AS (
  SELECT DISTINCT user_id, product_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM order_rows
), m AS (
  SELECT coalesce(l.day, b.day) AS day, l.day IS NOT NULL AS logged, b.day IS NOT NULL AS booked
  FROM (FROM l WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL) l
  FULL JOIN (FROM b WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL) b
    ON l.user_id = b.user_id AND l.product_id = b.product_id AND l.day = b.day
), d AS (
  SELECT day, count(*) FILTER (WHERE logged AND booked) AS matched, count(*) FILTER (WHERE NOT booked) AS only_in_log,
         count(*) FILTER (WHERE NOT logged) AS only_in_orders FROM m GROUP BY day
)
SELECT *, CASE WHEN matched + only_in_log > 0 THEN CAST((20000 * matched + matched + only_in_log) // (2 * (matched + only_in_log)) AS DOUBLE) / 100 END AS log_match_rate
FROM d
