-- The active share of each registration month's customers in each later month.
-- uses: successes, load_dim_customers
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INTEGER AS months_since,
  count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM (
  SELECT customer_id, date_trunc('month', registration_date)::DATE AS cohort_month,
    count(*) OVER (PARTITION BY cohort_month) AS cohort_size
  FROM load_dim_customers
) JOIN successes USING (customer_id)
WHERE transaction_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
