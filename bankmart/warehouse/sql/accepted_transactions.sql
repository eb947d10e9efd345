-- The typed lines of the accepted deliveries of transactions.
-- uses: null_tokens, refused_deliveries
SELECT * REPLACE (
  try_cast(amount AS DECIMAL(15, 2)) AS amount,
  try_cast(balance_before AS DECIMAL(15, 2)) AS balance_before,
  try_cast(balance_after AS DECIMAL(15, 2)) AS balance_after
) FROM (
  SELECT DISTINCT if(COLUMNS(*)::VARCHAR IN (FROM null_tokens), NULL, COLUMNS(*))
  FROM (SELECT * EXCLUDE (line_id, received_at) FROM feed_transactions)
  WHERE delivery_no NOT IN (SELECT delivery_no FROM refused_deliveries WHERE feed = 'feed_transactions')
)
