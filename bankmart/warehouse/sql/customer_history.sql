-- A version for each state of a customer whose tracked values differ from the state before.
-- uses: accepted_customers
WITH states AS (
  SELECT *, 0 AS delivery_no, false AS is_delivered FROM stg_customers
  UNION ALL BY NAME SELECT *, true AS is_delivered FROM accepted_customers
), openings AS (
  SELECT *, row(segment, branch_id, credit_score, estimated_salary) AS tracked FROM states
  QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY is_delivered, delivery_no)
)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_no,
  segment, branch_id, credit_score, estimated_salary,
  delivery_no AS from_delivery, lead(delivery_no) OVER in_order AS to_delivery, to_delivery IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY customer_id ORDER BY is_delivered, delivery_no)
