-- Staged fraud labels, each replaced by its last accepted line if it has one, and the new ones.
-- uses: accepted_fraud_labels
SELECT * FROM stg_fraud_labels ANTI JOIN accepted_fraud_labels USING (transaction_id)
UNION ALL
SELECT * EXCLUDE (delivery_no) FROM accepted_fraud_labels
QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY transaction_id)
