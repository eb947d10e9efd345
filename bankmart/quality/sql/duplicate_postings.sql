-- The successes that follow a like one within a minute.
-- uses: successes
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id, account_id, amount,
  date_diff('second', lag(transaction_at) OVER alike, transaction_at) AS seconds_apart
FROM successes
WHERE COLUMNS(['account_id', 'channel_id', 'transaction_type', 'amount', 'transaction_at']) IS NOT NULL
WINDOW alike AS (PARTITION BY account_id, channel_id, transaction_type, amount ORDER BY transaction_at, transaction_id)
QUALIFY seconds_apart <= 60
