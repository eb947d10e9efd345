-- Successful business by the customer's segment at the transaction's first delivery, and now.
-- uses: ingest_transactions, accepted_transactions, customer_history
WITH arrivals AS (
  SELECT *, CASE WHEN transaction_id IN (SELECT transaction_id FROM stg_transactions) THEN 0 ELSE (
    SELECT min(delivery_no) FROM accepted_transactions a WHERE a.transaction_id = t.transaction_id
  ) END AS arrived_in
  FROM ingest_transactions t WHERE upper(status) = 'SUCCESS'
)
SELECT old.segment AS segment_then, new.segment AS segment_now,
  count(*) AS tx_count, sum(amount)::DECIMAL(25, 2) AS tx_value
FROM arrivals t
LEFT JOIN customer_history old ON old.customer_id = t.customer_id
  AND old.from_delivery <= arrived_in AND coalesce(old.to_delivery > arrived_in, true)
LEFT JOIN customer_history new ON new.customer_id = t.customer_id AND new.is_current
GROUP BY ALL
