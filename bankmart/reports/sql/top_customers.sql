-- The twenty customers with the highest turnover.
-- uses: successes
SELECT customer_id, full_name, segment, count(*) AS tx_freq, sum(amount)::DECIMAL(25, 2) AS tx_value
FROM successes JOIN stg_customers USING (customer_id)
GROUP BY ALL ORDER BY tx_value DESC NULLS FIRST, customer_id LIMIT 20
