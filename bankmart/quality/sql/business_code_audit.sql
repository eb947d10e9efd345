-- The staged codes that their ids do not give.
-- uses: postings
SELECT * FROM (
  SELECT 'stg_customers', customer_id, 'customer_code', customer_code, printf('CST%06d', customer_id)
  FROM stg_customers
  UNION ALL SELECT 'stg_accounts', account_id, 'account_no', account_no, printf('000%08d', account_id)
  FROM stg_accounts
  UNION ALL SELECT 'stg_transactions', transaction_id, 'transaction_code', transaction_code,
    printf('TRX%010d', transaction_id) FROM postings
  UNION ALL SELECT 'stg_transactions', transaction_id, 'reference_no', reference_no,
    strftime(transaction_date, 'REF%Y%m%d') || printf('%08d', transaction_id) FROM postings
) codes(table_name, key_value, column_name, found_code, expected_code)
WHERE key_value >= 0 AND expected_code IS NOT NULL AND found_code IS DISTINCT FROM expected_code
