-- One fact row per staged transaction.
-- uses: postings
SELECT transaction_id, transaction_code, account_id, customer_id, branch_id, channel_id,
  strftime(transaction_date, '%Y%m%d')::BIGINT AS date_id,
  transaction_at, transaction_type, amount, balance_before, balance_after, status, reference_no,
  is_fraud, fraud_type, fraud_score,
  hour(transaction_at)::SMALLINT AS transaction_hour,
  coalesce(isodow(transaction_date) >= 6, false) AS is_weekend_transaction,
  CASE WHEN amount < 100_000 THEN 'Micro' WHEN amount < 1_000_000 THEN 'Small' WHEN amount < 5_000_000 THEN 'Medium'
       WHEN amount < 20_000_000 THEN 'Large' ELSE 'Very Large' END AS amount_segment,
  status IS NOT DISTINCT FROM 'SUCCESS' AS is_success
FROM postings
