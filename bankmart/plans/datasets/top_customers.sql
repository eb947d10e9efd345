-- The twenty customers with the highest successful turnover. A turnover of unknown size comes first.
WITH per_customer AS (
  SELECT customer_id, count(*) AS tx_freq, sum(amount) AS tx_value
  FROM fact_transaction WHERE is_success GROUP BY customer_id
)
SELECT customer_id, full_name, segment, tx_freq, tx_value
FROM per_customer JOIN dim_customers USING (customer_id)
ORDER BY tx_value DESC NULLS FIRST, customer_id
LIMIT 20
