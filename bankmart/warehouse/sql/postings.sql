-- Staged transactions with typed dates, upper-case type and status, and their fraud label.
SELECT t.* REPLACE (
  CASE WHEN transaction_date SIMILAR TO '\d{4}-\d\d-\d\d' AND transaction_date > '0001'
       THEN try_cast(transaction_date AS DATE) END AS transaction_date,
  CASE WHEN transaction_at SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AND transaction_at > '0001'
       THEN try_cast(transaction_at AS TIMESTAMP) END AS transaction_at,
  upper(transaction_type) AS transaction_type,
  upper(status) AS status
), coalesce(lower(is_fraud) = 'true', false) AS is_fraud, fraud_type, fraud_score,
  CASE WHEN flagged_at SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AND flagged_at > '0001'
       THEN try_cast(flagged_at AS TIMESTAMP) END AS flagged_at
FROM stg_transactions t LEFT JOIN stg_fraud_labels USING (transaction_id)
