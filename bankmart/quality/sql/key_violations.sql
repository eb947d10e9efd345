-- Null keys, and keys on several lines of one delivery.
SELECT feed, delivery_no, key_value,
  if(key_value IS NULL, 'null_key', 'repeated_key') AS violation, count(DISTINCT line_id) AS line_count
FROM (
  SELECT 'feed_customers' AS feed, delivery_no, line_id, customer_id AS key_value FROM feed_customers
  UNION ALL SELECT 'feed_accounts', delivery_no, line_id, account_id FROM feed_accounts
  UNION ALL SELECT 'feed_transactions', delivery_no, line_id, transaction_id FROM feed_transactions
  UNION ALL SELECT 'feed_fraud_labels', delivery_no, line_id, transaction_id FROM feed_fraud_labels
)
GROUP BY feed, delivery_no, key_value
HAVING key_value IS NULL OR line_count > 1
