-- The typed lines of the accepted deliveries of customers.
-- uses: null_tokens, refused_deliveries
SELECT * REPLACE (
  try_cast(credit_score AS INTEGER) AS credit_score,
  try_cast(estimated_salary AS DECIMAL(20, 4)) AS estimated_salary
) FROM (
  SELECT DISTINCT if(COLUMNS(*)::VARCHAR IN (FROM null_tokens), NULL, COLUMNS(*))
  FROM (SELECT * EXCLUDE (line_id, received_at) FROM feed_customers)
  WHERE delivery_no NOT IN (SELECT delivery_no FROM refused_deliveries WHERE feed = 'feed_customers')
)
