-- Customers by their main channels of two consecutive years.
-- uses: successes, load_dim_channels
WITH main AS (
  SELECT customer_id, year(transaction_date)::INTEGER AS year, channel_id, is_digital
  FROM successes JOIN load_dim_channels USING (channel_id) GROUP BY 1, 2, 3, 4
  QUALIFY row_number() OVER (PARTITION BY customer_id, year ORDER BY count(*) DESC, channel_id) = 1
)
SELECT b.year AS to_year, a.channel_id AS from_channel_id, b.channel_id AS to_channel_id,
  count(*) AS customer_count, b.is_digital AND NOT a.is_digital AS went_digital
FROM main a JOIN main b ON a.customer_id = b.customer_id AND b.year = a.year + 1
GROUP BY ALL
