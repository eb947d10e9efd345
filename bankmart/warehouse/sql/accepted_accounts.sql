-- The typed lines of the accepted deliveries of accounts.
-- uses: null_tokens, refused_deliveries
SELECT * REPLACE (
  try_cast(interest_rate AS DECIMAL(10, 4)) AS interest_rate
) FROM (
  SELECT DISTINCT if(COLUMNS(*)::VARCHAR IN (FROM null_tokens), NULL, COLUMNS(*))
  FROM (SELECT * EXCLUDE (line_id, received_at) FROM feed_accounts)
  WHERE delivery_no NOT IN (SELECT delivery_no FROM refused_deliveries WHERE feed = 'feed_accounts')
)
