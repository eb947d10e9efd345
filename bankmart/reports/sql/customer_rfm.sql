-- Each customer's fifth of all customers by recency, frequency and value.
-- uses: successes
SELECT *,
  (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
  (1 + 5 * (rank() OVER (ORDER BY tx_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
  (1 + 5 * (rank() OVER (ORDER BY tx_value) - 1) // count(*) OVER ())::INTEGER AS value_score
FROM (
  SELECT customer_id, (DATE '2026-02-28' - max(transaction_date))::INTEGER AS recency_days,
    count(*) AS tx_count, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS tx_value
  FROM successes SEMI JOIN stg_customers USING (customer_id)
  WHERE transaction_date <= DATE '2026-02-28' GROUP BY customer_id
)
