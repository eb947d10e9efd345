-- The faults of staged rows, and of all rows whose foreign keys lead to a faulty one.
-- uses: domain_violations, foreign_key_links, foreign_key_orphans
WITH RECURSIVE tables(table_name, target, key_name) AS (VALUES
  ('stg_branches', 'dim_branches', 'branch_id'), ('stg_channels', 'dim_channels', 'channel_id'),
  ('stg_dim_date', 'dim_date', 'date_id'), ('stg_customers', 'dim_customers', 'customer_id'),
  ('stg_accounts', 'dim_accounts', 'account_id'), ('stg_transactions', 'fact_transaction', 'transaction_id'),
  ('stg_fraud_labels', 'fact_transaction', 'transaction_id')
), own_faults AS (
  SELECT table_name, key_value, column_name, rule FROM domain_violations
  WHERE table_name <> 'stg_fraud_labels' OR key_value IN (SELECT transaction_id FROM stg_transactions)
  UNION SELECT table_name, key_value, column_name, 'no_parent' FROM foreign_key_orphans
), faults AS (
  SELECT * FROM own_faults
  UNION
  SELECT link.table_name, link.key_value, link.column_name, 'no_parent'
  FROM faults JOIN tables USING (table_name)
  JOIN foreign_key_links link ON link.column_name = key_name AND link.parent_key = faults.key_value
)
SELECT target AS table_name, column_name || ': ' || rule AS reason, count(*) AS row_count
FROM faults JOIN tables USING (table_name) GROUP BY ALL
