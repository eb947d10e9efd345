-- Successful business by product. The mean balance is over transactions, not over accounts.
WITH per_account AS (
  SELECT account_id, count(*) AS postings, sum(amount) AS turnover,
         sum(balance_after) AS balance_sum, count(balance_after) AS balance_count
  FROM fact_transaction WHERE is_success GROUP BY account_id
)
SELECT product_name, sum(postings) AS tx_count, cast(sum(turnover) AS decimal(25, 2)) AS tx_value,
       try_divide(cast(sum(balance_sum) AS double), sum(balance_count)) AS avg_balance
FROM per_account JOIN dim_accounts USING (account_id)
GROUP BY ALL
ORDER BY tx_value DESC NULLS FIRST
