-- Postings grouped by the number of long pauses on their account before them.
-- uses: postings
WITH paused AS (
  SELECT *, transaction_at - lag(transaction_at) OVER (PARTITION BY account_id ORDER BY transaction_at) AS pause
  FROM postings WHERE account_id IS NOT NULL AND transaction_at IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECONDS)
    OVER (PARTITION BY account_id ORDER BY transaction_at) AS session_no
  FROM paused
)
SELECT account_id, min(transaction_at) AS session_start, max(transaction_at) AS session_end, count(*) AS tx_count,
  count(*) FILTER (status = 'FAILED') AS failed_count, sum(amount)::DECIMAL(25, 2) AS tx_value
FROM numbered GROUP BY account_id, session_no
