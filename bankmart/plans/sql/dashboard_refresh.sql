-- The size and totals of each of the eight standing reports.
-- uses: daily_transactions, top_customers, segment_distribution, branch_performance
-- uses: channel_usage, product_performance, fraud_watchlist, repeated_failures
SELECT dataset, row_count, count_total::BIGINT AS count_total, value_total::DECIMAL(35, 2) AS value_total
FROM (
  SELECT 'daily_transactions', count(*), sum(tx_volume), sum(tx_value) FROM daily_transactions
  UNION ALL SELECT 'top_customers', count(*), sum(tx_freq), sum(tx_value) FROM top_customers
  UNION ALL SELECT 'segment_distribution', count(*), sum(customer_count), NULL FROM segment_distribution
  UNION ALL SELECT 'branch_performance', count(*), sum(tx_count), sum(tx_value) FROM branch_performance
  UNION ALL SELECT 'channel_usage', count(*), sum(tx_count), sum(tx_value) FROM channel_usage
  UNION ALL SELECT 'product_performance', count(*), sum(tx_count), sum(tx_value) FROM product_performance
  UNION ALL SELECT 'fraud_watchlist', count(*), NULL, sum(amount) FROM fraud_watchlist
  UNION ALL SELECT 'repeated_failures', count(*), sum(failed_count), NULL FROM repeated_failures
) datasets(dataset, row_count, count_total, value_total)
