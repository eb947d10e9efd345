-- The postings with a suspicious label and a known customer and channel.
-- uses: postings
SELECT transaction_id, transaction_code, full_name, channel_name, amount, status, fraud_type, fraud_score
FROM postings JOIN stg_customers USING (customer_id) JOIN stg_channels USING (channel_id)
WHERE is_fraud OR fraud_score > 0.7
