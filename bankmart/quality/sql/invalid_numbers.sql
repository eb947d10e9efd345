-- The delivered numbers that do not convert, with their delivery.
-- uses: null_tokens
SELECT * EXCLUDE (fits), CASE
  WHEN column_name = 'credit_score' AND raw_value NOT SIMILAR TO ' *[+-]?\d+ *' THEN 'malformed'
  WHEN raw_value NOT SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' THEN 'malformed'
  WHEN NOT fits THEN 'out_of_range' END AS reason
FROM (
  SELECT 'feed_customers', delivery_no, line_id, 'credit_score', credit_score,
    try_cast(credit_score AS INTEGER) IS NOT NULL FROM feed_customers
  UNION SELECT 'feed_customers', delivery_no, line_id, 'estimated_salary', estimated_salary,
    try_cast(estimated_salary AS DECIMAL(20, 4)) IS NOT NULL FROM feed_customers
  UNION SELECT 'feed_accounts', delivery_no, line_id, 'interest_rate', interest_rate,
    try_cast(interest_rate AS DECIMAL(10, 4)) IS NOT NULL FROM feed_accounts
  UNION SELECT 'feed_transactions', delivery_no, line_id, 'amount', amount,
    try_cast(amount AS DECIMAL(15, 2)) IS NOT NULL FROM feed_transactions
  UNION SELECT 'feed_transactions', delivery_no, line_id, 'balance_before', balance_before,
    try_cast(balance_before AS DECIMAL(15, 2)) IS NOT NULL FROM feed_transactions
  UNION SELECT 'feed_transactions', delivery_no, line_id, 'balance_after', balance_after,
    try_cast(balance_after AS DECIMAL(15, 2)) IS NOT NULL FROM feed_transactions
  UNION SELECT 'feed_fraud_labels', delivery_no, line_id, 'fraud_score', fraud_score,
    try_cast(fraud_score AS DECIMAL(6, 4)) IS NOT NULL FROM feed_fraud_labels
) numbers(feed, delivery_no, line_id, column_name, raw_value, fits)
WHERE raw_value NOT IN (FROM null_tokens) AND reason IS NOT NULL
