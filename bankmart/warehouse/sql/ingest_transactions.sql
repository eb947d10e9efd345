-- Staged transactions, each replaced by its last accepted line if it has one, and the new ones.
-- uses: accepted_transactions
SELECT * FROM stg_transactions ANTI JOIN accepted_transactions USING (transaction_id)
UNION ALL
SELECT * EXCLUDE (delivery_no) FROM accepted_transactions
QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY transaction_id)
