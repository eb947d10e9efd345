-- The successful ones among the latest good lines, per day.
-- uses: latest_good_lines
SELECT day AS transaction_date, count(*) AS tx_volume, sum(amount)::DECIMAL(25, 2) AS tx_value
FROM (
  SELECT *,
  CASE WHEN transaction_date SIMILAR TO '\d{4}-\d\d-\d\d' AND transaction_date > '0001'
       THEN try_cast(transaction_date AS DATE) END AS day
  FROM latest_good_lines
)
WHERE upper(status) = 'SUCCESS' AND day IS NOT NULL GROUP BY day
