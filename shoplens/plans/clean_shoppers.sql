-- Shoppers with birth dates retyped to DATEs.
SELECT id, gender, CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) END AS date_of_birth, signup_ts FROM shoppers
