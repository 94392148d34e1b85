-- Ages on 2022-12-31; people, visitors, buyers and net sales are each counted on their own per band.
WITH born AS (
  SELECT id, CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_birth AS DATE) END AS dob FROM shoppers
), aged AS (
  SELECT id, 2022 - year(dob) AS age FROM born
), band AS (
  SELECT id, CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 40 THEN '31-40' WHEN age BETWEEN 41 AND 50 THEN '41-50'
                  WHEN age BETWEEN 51 AND 60 THEN '51-60' WHEN age > 60 THEN '60+' END AS age_group FROM aged
), net AS (
  SELECT b.age_group, o.quantity * p.price AS gross, f.offer_name
  FROM order_rows o JOIN products p ON p.id = o.product_id JOIN offers f ON f.id = o.offer_id JOIN band b ON b.id = o.user_id
  WHERE o.status = 'placed'
), sales AS (
  SELECT age_group, sum(CASE WHEN offer_name IN ('50%_off', 'Buy_one_get_one_free') THEN gross * 0.50 WHEN offer_name = '500_off' THEN gross - 500
                             WHEN offer_name = '25%_discount' THEN gross * 0.75 WHEN offer_name = 'Buy_two_get_one_free' THEN gross * 0.67
                             ELSE gross END) AS net FROM net GROUP BY age_group
)
SELECT b.age_group, count(*) AS shoppers,
       count(*) FILTER (WHERE b.id IN (SELECT user_id FROM user_actions WHERE action_type = 'website_visit' AND user_id IS NOT NULL)) AS visitors,
       count(*) FILTER (WHERE b.id IN (SELECT user_id FROM order_rows WHERE status = 'placed' AND user_id IS NOT NULL)) AS buyers,
       coalesce(CAST(round(any_value(s.net), 2) AS DOUBLE), 0) AS net_sales
FROM band b LEFT JOIN sales s ON s.age_group IS NOT DISTINCT FROM b.age_group
GROUP BY b.age_group
