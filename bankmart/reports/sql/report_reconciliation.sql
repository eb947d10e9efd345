-- The outcome of each success's lookup in each dimension.
-- uses: load_fact_transaction, foreign_key_orphans
WITH lookups AS (
  SELECT transaction_id, amount, unnest(['date', 'branch', 'channel', 'customer', 'account']) AS dimension,
    unnest([date_id, branch_id, channel_id, customer_id, account_id]) AS id
  FROM load_fact_transaction WHERE is_success
), outcomes AS (
  SELECT lookups.*, if(id IS NULL, 'no_key', if(missing_value IS NULL, 'matched', 'unknown_key')) AS outcome
  FROM lookups LEFT JOIN foreign_key_orphans
    ON table_name = 'stg_transactions' AND key_value = transaction_id AND column_name = dimension || '_id'
)
SELECT dimension, outcome, count(transaction_id) AS tx_count, sum(amount)::DECIMAL(25, 2) AS tx_value
FROM (SELECT *, unnest(['matched', 'no_key', 'unknown_key']) AS outcome
      FROM unnest(['date', 'branch', 'channel', 'customer', 'account']) names(dimension))
LEFT JOIN outcomes USING (dimension, outcome)
GROUP BY ALL
