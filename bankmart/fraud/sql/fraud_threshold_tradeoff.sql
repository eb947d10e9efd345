-- Every labelled transaction held against each of twenty thresholds.
SELECT threshold, count(*) FILTER (fraud_score > threshold) AS alert_count,
  count(*) FILTER (fraud_score > threshold AND lower(is_fraud) = 'true') AS confirmed_count,
  confirmed_count / nullif(alert_count, 0) AS "precision",
  confirmed_count / nullif(count(*) FILTER (lower(is_fraud) = 'true'), 0) AS recall
FROM (SELECT *, (0.05 * unnest(range(20)))::DECIMAL(3, 2) AS threshold FROM stg_fraud_labels)
SEMI JOIN stg_transactions USING (transaction_id)
GROUP BY threshold
