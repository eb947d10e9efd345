-- The successes that do not open on the balance of the one before.
-- uses: successes
SELECT transaction_id, account_id, lag(transaction_id) OVER ledger AS previous_transaction_id,
  (balance_before - lag(balance_after) OVER ledger)::DECIMAL(16, 2) AS gap
FROM successes WHERE account_id IS NOT NULL AND transaction_at IS NOT NULL
WINDOW ledger AS (PARTITION BY account_id ORDER BY transaction_at, transaction_id)
QUALIFY gap <> 0
