-- Each delivery's verdict, and its lines compared with the state before them.
-- uses: accepted_customers, accepted_accounts, accepted_transactions, accepted_fraud_labels
WITH states AS (
  SELECT 'feed_customers' AS feed, delivery_no, customer_id AS id,
    row(*COLUMNS(* EXCLUDE (delivery_no)))::VARCHAR AS content
  FROM (FROM stg_customers UNION ALL BY NAME FROM accepted_customers)
  UNION ALL SELECT 'feed_accounts', delivery_no, account_id,
    row(*COLUMNS(* EXCLUDE (delivery_no)))::VARCHAR
  FROM (FROM stg_accounts UNION ALL BY NAME FROM accepted_accounts)
  UNION ALL SELECT 'feed_transactions', delivery_no, transaction_id,
    row(*COLUMNS(* EXCLUDE (delivery_no)))::VARCHAR
  FROM (FROM stg_transactions UNION ALL BY NAME FROM accepted_transactions)
  UNION ALL SELECT 'feed_fraud_labels', delivery_no, transaction_id,
    row(*COLUMNS(* EXCLUDE (delivery_no)))::VARCHAR
  FROM (FROM stg_fraud_labels UNION ALL BY NAME FROM accepted_fraud_labels)
), compared AS (
  SELECT *, lag(content) OVER (PARTITION BY feed, id ORDER BY delivery_no NULLS FIRST) AS earlier FROM states
), deliveries(feed, delivery_no, rows_read) AS (
  SELECT 'feed_customers', delivery_no, count(DISTINCT line_id) FROM feed_customers GROUP BY ALL
  UNION ALL SELECT 'feed_accounts', delivery_no, count(DISTINCT line_id) FROM feed_accounts GROUP BY ALL
  UNION ALL SELECT 'feed_transactions', delivery_no, count(DISTINCT line_id) FROM feed_transactions GROUP BY ALL
  UNION ALL SELECT 'feed_fraud_labels', delivery_no, count(DISTINCT line_id) FROM feed_fraud_labels GROUP BY ALL
)
SELECT feed, delivery_no, rows_read, count(id) > 0 AS accepted,
  count(id) FILTER (earlier IS NULL) AS inserted,
  count(id) FILTER (earlier <> content) AS updated,
  count(id) FILTER (earlier = content) AS unchanged
FROM deliveries LEFT JOIN compared USING (feed, delivery_no)
GROUP BY feed, delivery_no, rows_read
