-- An outgoing and an incoming success that are alone in having their time and amount.
-- uses: successes
WITH sides AS (
  SELECT * FROM successes
  WHERE transaction_type IN ('TRANSFER_OUT', 'TRANSFER_IN') AND account_id IS NOT NULL AND amount > 0
  QUALIFY count(*) OVER (PARTITION BY transaction_at, amount) = 2
)
SELECT o.transaction_id AS out_transaction_id, i.transaction_id AS in_transaction_id,
  o.account_id AS from_account_id, i.account_id AS to_account_id, transaction_at AS transferred_at, amount
FROM sides o JOIN sides i USING (transaction_at, amount)
WHERE o.transaction_type = 'TRANSFER_OUT' AND i.transaction_type = 'TRANSFER_IN' AND o.account_id <> i.account_id
