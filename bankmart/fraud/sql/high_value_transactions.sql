-- The postings of twenty million or more.
-- uses: postings
SELECT transaction_id, transaction_code, full_name, channel_name, amount, status, is_fraud, fraud_score
FROM postings LEFT JOIN stg_customers USING (customer_id) LEFT JOIN stg_channels USING (channel_id)
WHERE amount >= 20_000_000
