-- The twenty most suspicious transactions. Confirmed fraud without a score comes first.
-- Only a customer's own first twenty can be among them, so each task sends on no more of a busy customer's.
WITH suspicious AS (
  SELECT transaction_id, transaction_code, customer_id, channel_name, amount, status, fraud_score,
         row_number() OVER (PARTITION BY customer_id ORDER BY fraud_score DESC NULLS FIRST, transaction_id) AS place
  FROM fact_transaction JOIN dim_channels USING (channel_id)
  WHERE is_fraud OR fraud_score > 0.7
)
SELECT transaction_code, full_name, channel_name, amount, status, fraud_score
FROM suspicious JOIN dim_customers USING (customer_id)
WHERE place <= 20
ORDER BY fraud_score DESC NULLS FIRST, transaction_id
LIMIT 20
