-- One profile per customer.
-- uses: postings, successes, load_dim_accounts
SELECT customer_id, segment,
  (SELECT count(*) FROM load_dim_accounts WHERE customer_id = c.customer_id) AS account_count,
  (SELECT count(*) FROM load_dim_accounts WHERE customer_id = c.customer_id AND NOT is_closed) AS open_account_count,
  (SELECT count(*) FROM successes WHERE customer_id = c.customer_id) AS tx_count,
  (SELECT sum(amount) FROM successes WHERE customer_id = c.customer_id)::DECIMAL(25, 2) AS tx_value,
  (SELECT min(transaction_date) FROM successes WHERE customer_id = c.customer_id) AS first_tx_date,
  (SELECT max(transaction_date) FROM successes WHERE customer_id = c.customer_id) AS last_tx_date,
  (SELECT channel_id FROM successes WHERE customer_id = c.customer_id AND channel_id IS NOT NULL
   GROUP BY channel_id ORDER BY count(*) DESC, channel_id LIMIT 1) AS main_channel_id,
  (SELECT count(*) FROM postings WHERE customer_id = c.customer_id AND status = 'FAILED') AS failed_count,
  (SELECT count(*) FROM postings WHERE customer_id = c.customer_id AND is_fraud) AS fraud_count
FROM stg_customers c
