-- The accounts with at least three timed failures, and their third.
-- uses: postings
SELECT account_id, count(*) AS failed_count,
  list(transaction_id ORDER BY transaction_at, transaction_id)[3] AS third_transaction_id,
  list(transaction_at ORDER BY transaction_at)[3] AS third_failed_at, max(transaction_at) AS last_failed_at
FROM postings WHERE status = 'FAILED' AND account_id IS NOT NULL AND transaction_at IS NOT NULL
GROUP BY account_id HAVING failed_count >= 3
