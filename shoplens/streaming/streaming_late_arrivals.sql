-- Per arrival day: arrivals, rows more than an hour late, unparsable rows, largest delay.
WITH a AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_day, CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(action_timestamp AS TIMESTAMP) END AS ts,
                  timezone('UTC', received_at) AS r FROM user_actions)
SELECT arrival_day, CAST(count(*) AS BIGINT) AS arrivals,
       CAST(count(*) FILTER (WHERE ts IS NOT NULL AND epoch_us(r) - epoch_us(ts) > 3600000000) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS unparsable_rows,
       CAST(max(floor((epoch_us(r) - epoch_us(ts)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM a GROUP BY arrival_day
