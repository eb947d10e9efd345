-- The latest raw line of each transaction.
SELECT * EXCLUDE (line_id, delivery_no, received_at), line_id, delivery_no,
  count(*) OVER (PARTITION BY transaction_id) AS version_count
FROM (SELECT DISTINCT * FROM feed_transactions WHERE transaction_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_no DESC, line_id DESC) = 1
