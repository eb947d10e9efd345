-- Failures grouped by the number of successes before them, together with the success that follows.
-- uses: postings
SELECT first(transaction_id ORDER BY transaction_at, transaction_id) AS first_transaction_id, account_id,
  count(*) FILTER (status = 'FAILED') AS failure_count,
  min(transaction_at) AS started_at, max(transaction_at) FILTER (status = 'FAILED') AS ended_at,
  max(transaction_id) FILTER (status = 'SUCCESS') AS next_success_id,
  max(amount) FILTER (status = 'SUCCESS') AS next_success_amount
FROM (
  SELECT *, count(*) FILTER (status = 'SUCCESS') OVER (
    PARTITION BY account_id ORDER BY transaction_at, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS successes_before
  FROM postings WHERE status IN ('SUCCESS', 'FAILED') AND account_id IS NOT NULL AND transaction_at IS NOT NULL
)
GROUP BY account_id, successes_before HAVING failure_count >= 3
