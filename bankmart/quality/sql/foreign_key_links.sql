-- Every staged foreign key that is not null.
-- uses: load_fact_transaction
UNPIVOT (
  SELECT 'stg_customers' AS table_name, customer_id AS key_value, branch_id FROM stg_customers
  UNION ALL BY NAME
  SELECT 'stg_accounts' AS table_name, account_id AS key_value, customer_id, branch_id FROM stg_accounts
  UNION ALL BY NAME
  SELECT 'stg_transactions' AS table_name, transaction_id AS key_value,
    account_id, customer_id, branch_id, channel_id, date_id FROM load_fact_transaction
) ON account_id, customer_id, branch_id, channel_id, date_id INTO NAME column_name VALUE parent_key
