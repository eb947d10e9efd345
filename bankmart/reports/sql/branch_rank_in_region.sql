-- Every branch's ranks and share within its region.
-- uses: successes
SELECT *, (rank() OVER (PARTITION BY region ORDER BY tx_value DESC))::INTEGER AS value_rank,
  (rank() OVER (PARTITION BY region ORDER BY tx_count DESC))::INTEGER AS count_rank,
  tx_value::DOUBLE / nullif(sum(tx_value) OVER (PARTITION BY region), 0)::DOUBLE AS value_share
FROM (
  SELECT branch_id, branch_name, region, count(transaction_id) AS tx_count,
    coalesce(sum(amount), 0)::DECIMAL(25, 2) AS tx_value
  FROM stg_branches LEFT JOIN successes USING (branch_id) GROUP BY ALL
)
