-- The twenty alerts with the highest score.
-- uses: stream_fraud_alerts
SELECT * EXCLUDE (transaction_id, fraud_type) FROM stream_fraud_alerts
ORDER BY fraud_score DESC NULLS FIRST, transaction_id LIMIT 20
