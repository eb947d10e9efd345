-- Successes and their mean closing balance per product.
-- uses: successes
SELECT product_name, count(*) AS tx_count, sum(amount)::DECIMAL(25, 2) AS tx_value,
  sum(balance_after)::DOUBLE / count(balance_after) AS avg_balance
FROM successes JOIN stg_accounts USING (account_id)
GROUP BY ALL ORDER BY tx_value DESC NULLS FIRST
