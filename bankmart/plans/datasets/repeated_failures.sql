-- Accounts with three or more failed transactions over all time.
WITH per_account AS (
  SELECT account_id, count(*) AS failed_count FROM fact_transaction WHERE status = 'FAILED' GROUP BY ALL
)
SELECT account_id, failed_count FROM per_account WHERE failed_count >= 3 ORDER BY failed_count DESC, account_id
