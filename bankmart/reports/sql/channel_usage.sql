-- Successes per channel and staged week number.
-- uses: successes, load_dim_channels
SELECT channel_name, is_digital, week_of_year, count(*) AS tx_count, sum(amount)::DECIMAL(25, 2) AS tx_value
FROM successes JOIN load_dim_channels USING (channel_id)
JOIN stg_dim_date ON date_id = strftime(transaction_date, '%Y%m%d')::BIGINT
GROUP BY ALL ORDER BY week_of_year NULLS LAST
