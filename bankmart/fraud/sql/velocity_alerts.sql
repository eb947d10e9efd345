-- The postings with at least five on their account in the ten minutes up to them.
-- uses: postings
SELECT transaction_id, account_id, transaction_at,
  count(*) OVER recent AS window_count, (sum(amount) OVER recent)::DECIMAL(25, 2) AS window_value
FROM postings WHERE account_id IS NOT NULL AND transaction_at IS NOT NULL
WINDOW recent AS (PARTITION BY account_id ORDER BY transaction_at RANGE INTERVAL 600 SECONDS PRECEDING)
QUALIFY window_count >= 5
