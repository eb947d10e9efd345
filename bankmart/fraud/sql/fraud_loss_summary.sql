-- Confirmed fraud per type and channel.
-- uses: postings
SELECT fraud_type, channel_name, count(*) AS case_count, count(DISTINCT customer_id) AS customer_count,
  coalesce(sum(amount) FILTER (status = 'SUCCESS'), 0)::DECIMAL(25, 2) AS loss_value,
  median(date_diff('second', transaction_at, flagged_at))::DOUBLE AS median_delay_seconds
FROM postings LEFT JOIN stg_channels USING (channel_id) WHERE is_fraud GROUP BY ALL
