-- The digital share of each week, and of the thirteen weeks up to it.
-- uses: successes, load_dim_channels
SELECT *, sum(digital_count) OVER recent / sum(tx_count) OVER recent AS share_13_weeks
FROM (
  SELECT date_trunc('week', transaction_date)::DATE AS week_start, count(*) AS tx_count,
    count(*) FILTER (is_digital) AS digital_count, digital_count / tx_count AS digital_share,
    coalesce(sum(amount) FILTER (is_digital), 0)::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS digital_value_share
  FROM successes JOIN load_dim_channels USING (channel_id) WHERE transaction_date IS NOT NULL GROUP BY week_start
)
WINDOW recent AS (ORDER BY week_start RANGE INTERVAL 84 DAYS PRECEDING)
