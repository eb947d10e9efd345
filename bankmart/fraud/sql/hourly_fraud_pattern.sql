-- Postings and fraud per hour and kind of day.
-- uses: load_fact_transaction
SELECT transaction_hour, is_weekend_transaction, count(*) AS tx_count, sum(amount)::DECIMAL(25, 2) AS tx_value,
  count(*) FILTER (is_fraud) AS fraud_count, fraud_count / tx_count AS fraud_rate
FROM load_fact_transaction GROUP BY transaction_hour, is_weekend_transaction
