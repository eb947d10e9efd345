-- The successes above five times their account's mean of the 365 days before.
-- uses: successes
SELECT transaction_id, account_id, amount,
  count(*) OVER history AS history_count, (sum(amount) OVER history)::DOUBLE / history_count AS history_mean
FROM successes WHERE account_id IS NOT NULL AND amount > 0 AND transaction_date IS NOT NULL
WINDOW history AS (
  PARTITION BY account_id ORDER BY transaction_date
  RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY history_count >= 5 AND amount * history_count > 5 * sum(amount) OVER history
