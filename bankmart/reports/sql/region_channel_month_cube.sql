-- Successes and their customers for every subset of region, channel and month.
-- uses: successes
SELECT grouping(region, channel_name, month_start)::INTEGER AS level, region, channel_name, month_start,
  count(*) AS tx_count, sum(amount)::DECIMAL(25, 2) AS tx_value, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM successes)
JOIN stg_branches USING (branch_id) JOIN stg_channels USING (channel_id)
WHERE transaction_date IS NOT NULL
GROUP BY CUBE (region, channel_name, month_start) HAVING tx_count > 0
