-- On each calendar day, the sum of the balances that stand at its end.
-- uses: successes, load_dim_date
WITH balances AS (
  SELECT product_name, balance_after, transaction_at::DATE AS since,
    lead(since, 1, DATE 'infinity') OVER (PARTITION BY account_id ORDER BY transaction_at, transaction_id) AS until
  FROM successes JOIN stg_accounts USING (account_id)
  WHERE transaction_at IS NOT NULL AND balance_after IS NOT NULL
)
SELECT product_name, full_date AS balance_date,
  count(*) AS account_count, sum(balance_after)::DECIMAL(25, 2) AS total_balance
FROM balances JOIN (SELECT DISTINCT full_date FROM load_dim_date) ON full_date >= since AND full_date < until
GROUP BY ALL
