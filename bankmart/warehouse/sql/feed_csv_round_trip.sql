-- The customer dimension as text, with null tokens as null.
-- uses: load_dim_customers, null_tokens
SELECT * REPLACE (customer_id::BIGINT AS customer_id) FROM (
  SELECT if(COLUMNS(*)::VARCHAR IN (FROM null_tokens), NULL, COLUMNS(*)::VARCHAR) FROM (
    SELECT * EXCLUDE (age, credit_score_segment, salary_segment) REPLACE (if(is_active, 'True', 'False') AS is_active)
    FROM load_dim_customers
  )
)
