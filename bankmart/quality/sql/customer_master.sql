-- Each customer with the figures and the newest details of all customers that duplicate pairs lead to.
-- uses: duplicate_customer_candidates, load_dim_customers
WITH RECURSIVE links AS (
  SELECT customer_id, other_customer_id AS other_id FROM duplicate_customer_candidates
  UNION ALL SELECT other_customer_id, customer_id FROM duplicate_customer_candidates
), reach AS (
  SELECT customer_id AS start_id, customer_id FROM stg_customers
  UNION SELECT start_id, other_id FROM reach JOIN links USING (customer_id)
), records AS (
  SELECT *, row_number() OVER (ORDER BY registration_date NULLS FIRST, customer_id) AS recency,
    (SELECT count(*) FROM stg_accounts a WHERE a.customer_id = c.customer_id) AS accounts
  FROM load_dim_customers c
)
SELECT start_id AS customer_id, min(reach.customer_id) AS master_id, count(*) AS record_count,
  sum(accounts)::BIGINT AS account_count,
  arg_max(full_name, recency) FILTER (trim(full_name, ' ') <> '') AS full_name,
  arg_max(email, recency) FILTER (trim(email, ' ') <> '') AS email,
  arg_max(phone, recency) FILTER (trim(phone, ' ') <> '') AS phone,
  arg_max(segment, recency) FILTER (trim(segment, ' ') <> '') AS segment
FROM reach JOIN records USING (customer_id)
GROUP BY start_id
