-- A statement per account and month.
-- uses: successes
SELECT account_id, date_trunc('month', transaction_at)::DATE AS month_start, count(*) AS tx_count,
  first(balance_before ORDER BY transaction_at, transaction_id) AS opening_balance,
  coalesce(sum(amount) FILTER (transaction_type IN ('DEBIT', 'TRANSFER_OUT', 'TARIK_TUNAI', 'PEMBAYARAN')), 0
  )::DECIMAL(25, 2) AS debit_total,
  (coalesce(sum(amount), 0) - debit_total)::DECIMAL(25, 2) AS credit_total,
  last(balance_after ORDER BY transaction_at, transaction_id) AS closing_balance
FROM successes WHERE account_id IS NOT NULL AND transaction_at IS NOT NULL
GROUP BY account_id, month_start
