-- Successes per branch name and region.
-- uses: successes
SELECT branch_name, region, count(*) AS tx_count, sum(amount)::DECIMAL(25, 2) AS tx_value
FROM successes JOIN stg_branches USING (branch_id)
GROUP BY ALL ORDER BY tx_value DESC NULLS FIRST
