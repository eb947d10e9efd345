-- The latest good lines, and the staged transactions that have none.
-- uses: latest_good_lines
SELECT * FROM latest_good_lines
UNION ALL SELECT *, NULL FROM stg_transactions ANTI JOIN latest_good_lines USING (transaction_id)
