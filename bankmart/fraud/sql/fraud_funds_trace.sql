-- Every chain of transfers from a fraudulent one, reduced to the best chain to each transfer.
-- uses: transfer_matching
WITH RECURSIVE chains AS (
  SELECT *, 1 AS hops, out_transaction_id AS origin_transaction_id FROM transfer_matching
  WHERE out_transaction_id IN (SELECT transaction_id FROM stg_fraud_labels WHERE lower(is_fraud) = 'true')
  UNION
  SELECT t.*, hops + 1, origin_transaction_id FROM chains c JOIN transfer_matching t
    ON t.from_account_id = c.to_account_id
    AND t.transferred_at > c.transferred_at AND t.transferred_at <= c.transferred_at + INTERVAL 24 HOURS
)
SELECT * EXCLUDE (in_transaction_id, transferred_at) FROM chains
QUALIFY row_number() OVER (PARTITION BY out_transaction_id ORDER BY hops, origin_transaction_id) = 1
