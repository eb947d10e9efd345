-- The twenty customers with most successes in each segment.
-- uses: successes
SELECT customer_id, full_name, segment,
  (row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, customer_id))::INTEGER AS position,
  count(*) AS tx_freq, sum(amount)::DECIMAL(25, 2) AS tx_value
FROM successes JOIN stg_customers USING (customer_id)
GROUP BY customer_id, full_name, segment
QUALIFY position <= 20
