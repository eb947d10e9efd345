-- For each customer, the lowest and the number of all customers that links lead to.
-- uses: contact_links
WITH RECURSIVE reach AS (
  SELECT customer_id AS start_id, customer_id FROM stg_customers
  UNION SELECT start_id, other_id FROM reach JOIN contact_links USING (customer_id)
)
SELECT start_id AS customer_id, min(customer_id) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY start_id
