-- The days between booking and delivery, per delivery.
SELECT delivery_no, count(*) AS line_count, count(*) - count(lag) AS undated_count,
  count(*) FILTER (lag > 7) AS late_count,
  quantile_disc(lag, 0.5)::INTEGER AS median_lag_days, max(lag)::INTEGER AS max_lag_days
FROM (
  SELECT DISTINCT line_id, delivery_no, received_at::DATE -
  CASE WHEN transaction_date SIMILAR TO '\d{4}-\d\d-\d\d' AND transaction_date > '0001'
       THEN try_cast(transaction_date AS DATE) END AS lag
  FROM feed_transactions
)
GROUP BY delivery_no
