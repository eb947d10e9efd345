-- For each transaction, its latest line that has a key and valid numbers, typed.
-- uses: null_tokens, feed_cast_errors
SELECT * EXCLUDE (line_id, delivery_no, received_at) REPLACE (
  try_cast(amount AS DECIMAL(15, 2)) AS amount,
  try_cast(balance_before AS DECIMAL(15, 2)) AS balance_before,
  try_cast(balance_after AS DECIMAL(15, 2)) AS balance_after
), delivery_no
FROM (SELECT if(COLUMNS(*)::VARCHAR IN (FROM null_tokens), NULL, COLUMNS(*)) FROM feed_transactions)
WHERE transaction_id IS NOT NULL
  AND line_id NOT IN (SELECT line_id FROM feed_cast_errors WHERE feed = 'feed_transactions')
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_no DESC, line_id DESC) = 1
