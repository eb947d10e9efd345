-- Each posting counted in the four windows that hold it.
-- uses: postings
SELECT channel_id, time_bucket(INTERVAL 6 HOURS, transaction_at) - to_hours(hours_back) AS window_start,
  count(*) AS tx_count, count(*) FILTER (status = 'FAILED') AS failed_count, failed_count / tx_count AS failure_rate
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM postings)
WHERE channel_id IS NOT NULL AND transaction_at IS NOT NULL
GROUP BY channel_id, window_start
