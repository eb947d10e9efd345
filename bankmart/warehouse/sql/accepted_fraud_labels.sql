-- The typed lines of the accepted deliveries of fraud labels.
-- uses: null_tokens, refused_deliveries
SELECT * REPLACE (
  try_cast(fraud_score AS DECIMAL(6, 4)) AS fraud_score
) FROM (
  SELECT DISTINCT if(COLUMNS(*)::VARCHAR IN (FROM null_tokens), NULL, COLUMNS(*))
  FROM (SELECT * EXCLUDE (line_id, received_at) FROM feed_fraud_labels)
  WHERE delivery_no NOT IN (SELECT delivery_no FROM refused_deliveries WHERE feed = 'feed_fraud_labels')
)
