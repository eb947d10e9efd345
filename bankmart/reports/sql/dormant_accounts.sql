-- The active accounts that have been idle for a year.
-- uses: successes, load_dim_accounts
SELECT account_id, customer_id, product_name, last_transaction_date,
  (DATE '2026-02-28' - coalesce(last_transaction_date, open_date))::INTEGER AS idle_days
FROM load_dim_accounts LEFT JOIN (
  SELECT account_id, max(transaction_date) AS last_transaction_date
  FROM successes WHERE transaction_date <= DATE '2026-02-28' GROUP BY ALL
) USING (account_id)
WHERE upper(status) = 'ACTIVE' AND idle_days >= 365
