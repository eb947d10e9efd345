-- Customers and their postings per credit band and salary band.
-- uses: postings, load_dim_customers
SELECT credit_score_segment, salary_segment, count(DISTINCT customer_id) AS customer_count,
  count(DISTINCT customer_id) FILTER (s.credit_score IS NULL OR s.estimated_salary IS NULL) AS unscored_count,
  count(transaction_id) AS tx_count,
  (sum(amount) FILTER (status = 'SUCCESS'))::DECIMAL(25, 2) AS success_value,
  count(*) FILTER (status = 'FAILED') / nullif(tx_count, 0) AS failure_rate
FROM load_dim_customers JOIN stg_customers s USING (customer_id) LEFT JOIN postings USING (customer_id)
GROUP BY credit_score_segment, salary_segment
