-- Successful business by branch name and region. Branches that share both are shown as one.
WITH per_branch AS (
  SELECT branch_id, count(*) AS postings, sum(amount) AS turnover
  FROM fact_transaction WHERE is_success GROUP BY branch_id
)
SELECT branch_name, region, sum(postings) AS tx_count, cast(sum(turnover) AS decimal(25, 2)) AS tx_value
FROM per_branch JOIN dim_branches USING (branch_id)
GROUP BY ALL
ORDER BY tx_value DESC NULLS FIRST
