-- The staged values that do not fit the warehouse's types.
WITH cells(table_name, key_value, column_name, v) AS (
  FROM (UNPIVOT (SELECT 'stg_branches' AS t, branch_id AS k, COLUMNS(*)::VARCHAR FROM stg_branches)
    ON COLUMNS(* EXCLUDE (t, k)))
  UNION ALL
  FROM (UNPIVOT (SELECT 'stg_channels' AS t, channel_id AS k, COLUMNS(*)::VARCHAR FROM stg_channels)
    ON COLUMNS(* EXCLUDE (t, k)))
  UNION ALL
  FROM (UNPIVOT (SELECT 'stg_dim_date' AS t, date_id AS k, COLUMNS(*)::VARCHAR FROM stg_dim_date)
    ON COLUMNS(* EXCLUDE (t, k)))
  UNION ALL
  FROM (UNPIVOT (SELECT 'stg_customers' AS t, customer_id AS k, COLUMNS(*)::VARCHAR FROM stg_customers)
    ON COLUMNS(* EXCLUDE (t, k)))
  UNION ALL
  FROM (UNPIVOT (SELECT 'stg_accounts' AS t, account_id AS k, COLUMNS(*)::VARCHAR FROM stg_accounts)
    ON COLUMNS(* EXCLUDE (t, k)))
  UNION ALL
  FROM (UNPIVOT (SELECT 'stg_transactions' AS t, transaction_id AS k, COLUMNS(*)::VARCHAR FROM stg_transactions)
    ON COLUMNS(* EXCLUDE (t, k)))
  UNION ALL
  FROM (UNPIVOT (SELECT 'stg_fraud_labels' AS t, transaction_id AS k, fraud_type FROM stg_fraud_labels)
    ON fraud_type)
), limits(most, names) AS (VALUES
  (1, ['gender']), (5, ['currency']), (10, ['branch_type', 'status']),
  (20, ['branch_code', 'channel_code', 'channel_category', 'month_name', 'day_name', 'customer_code', 'phone',
        'segment', 'account_no', 'account_type', 'transaction_code', 'transaction_type']),
  (30, ['reference_no', 'fraud_type']),
  (50, ['city', 'province', 'region', 'channel_name', 'job_segment', 'product_name']),
  (100, ['branch_name', 'full_name', 'email']), (200, ['description'])
)
SELECT table_name, key_value, column_name, CASE
  WHEN length(v) > most THEN 'too_long'
  WHEN column_name = 'close_date' AND v = '' THEN NULL
  WHEN suffix(column_name, '_date')
    AND (v NOT SIMILAR TO '\d{4}-\d\d-\d\d' OR v < '0001' OR try_cast(v AS DATE) IS NULL) THEN 'bad_date'
  WHEN column_name = 'transaction_at' AND (v NOT SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
    OR v < '0001' OR try_cast(v AS TIMESTAMP) IS NULL) THEN 'bad_time'
  WHEN column_name = 'estimated_salary' AND abs(try_cast(v AS DECIMAL(20, 4))) >= 9999999999999.995 THEN 'overflow'
  WHEN column_name = 'interest_rate' AND abs(try_cast(v AS DECIMAL(20, 4))) >= 999.995 THEN 'overflow'
  END AS rule
FROM cells LEFT JOIN (SELECT most, unnest(names) AS column_name FROM limits) USING (column_name)
WHERE rule IS NOT NULL
