-- Successful business by channel and week number, with all years laid over each other.
WITH per_channel_day AS (
  SELECT channel_id, date_id, count(*) AS postings, sum(amount) AS turnover
  FROM fact_transaction WHERE is_success GROUP BY channel_id, date_id
)
SELECT channel_name, is_digital, week_of_year,
       sum(postings) AS tx_count, cast(sum(turnover) AS decimal(25, 2)) AS tx_value
FROM per_channel_day JOIN dim_channels USING (channel_id) JOIN dim_date USING (date_id)
GROUP BY ALL
ORDER BY week_of_year NULLS LAST
