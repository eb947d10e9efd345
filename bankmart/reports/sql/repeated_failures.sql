-- The accounts with at least three failures.
-- uses: postings
SELECT account_id, count(*) FILTER (status = 'FAILED') AS failed_count FROM postings
GROUP BY ALL HAVING failed_count >= 3 ORDER BY failed_count DESC
