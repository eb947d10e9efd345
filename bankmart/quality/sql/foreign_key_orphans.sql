-- The staged foreign keys without a staged parent.
-- uses: foreign_key_links
WITH parents(column_name, parent_key) AS (
  SELECT 'branch_id', branch_id FROM stg_branches
  UNION ALL SELECT 'customer_id', customer_id FROM stg_customers
  UNION ALL SELECT 'account_id', account_id FROM stg_accounts
  UNION ALL SELECT 'channel_id', channel_id FROM stg_channels
  UNION ALL SELECT 'date_id', date_id FROM stg_dim_date
)
SELECT table_name, key_value, column_name, parent_key AS missing_value
FROM foreign_key_links ANTI JOIN parents USING (column_name, parent_key)
