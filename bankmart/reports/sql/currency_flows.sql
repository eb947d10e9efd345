-- Credits and debits per month and account currency.
-- uses: successes
SELECT date_trunc('month', transaction_date)::DATE AS month_start, currency,
  coalesce(sum(amount) FILTER (is_debit IS NOT TRUE), 0)::DECIMAL(25, 2) AS inflow,
  coalesce(sum(amount) FILTER (is_debit), 0)::DECIMAL(25, 2) AS outflow,
  (inflow - outflow)::DECIMAL(25, 2) AS net_flow
FROM (SELECT *, transaction_type IN ('DEBIT', 'TRANSFER_OUT', 'TARIK_TUNAI', 'PEMBAYARAN') AS is_debit FROM successes)
LEFT JOIN stg_accounts USING (account_id)
WHERE transaction_date IS NOT NULL
GROUP BY month_start, currency
