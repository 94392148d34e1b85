-- Valid, missing and unparsable values of every text date or time column.
WITH r AS (
  SELECT 'shoppers' AS table_name, 'date_of_birth' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE date_of_birth IS NULL) AS null_values,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) END IS NOT NULL) AS valid_values FROM shoppers
  UNION ALL SELECT 'campaigns' AS table_name, 'start_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE start_date IS NULL) AS null_values,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END IS NOT NULL) AS valid_values FROM campaigns
  UNION ALL SELECT 'campaigns' AS table_name, 'end_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE end_date IS NULL) AS null_values,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END IS NOT NULL) AS valid_values FROM campaigns
  UNION ALL SELECT 'calendar_days' AS table_name, 'date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE date IS NULL) AS null_values,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END IS NOT NULL) AS valid_values FROM calendar_days
  UNION ALL SELECT 'order_rows' AS table_name, 'date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE date IS NULL) AS null_values,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END IS NOT NULL) AS valid_values FROM order_rows
  UNION ALL SELECT 'user_actions' AS table_name, 'action_timestamp' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE action_timestamp IS NULL) AS null_values,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(action_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(action_timestamp AS TIMESTAMP) END IS NOT NULL) AS valid_values FROM user_actions
)
SELECT table_name, column_name, CAST(total_rows AS BIGINT) AS total_rows, CAST(null_values AS BIGINT) AS null_values,
       CAST(valid_values AS BIGINT) AS valid_values, CAST(total_rows - null_values - valid_values AS BIGINT) AS invalid_values FROM r
