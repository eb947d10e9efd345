-- The days whose successful totals differ before and after the deliveries.
-- uses: ingest_transactions
SELECT day AS transaction_date,
  count(*) FILTER (side = 'before') AS volume_before,
  count(*) FILTER (side = 'after') AS volume_after,
  coalesce(sum(amount) FILTER (side = 'before'), 0)::DECIMAL(25, 2) AS value_before,
  coalesce(sum(amount) FILTER (side = 'after'), 0)::DECIMAL(25, 2) AS value_after
FROM (
  SELECT *,
  CASE WHEN transaction_date SIMILAR TO '\d{4}-\d\d-\d\d' AND transaction_date > '0001'
       THEN try_cast(transaction_date AS DATE) END AS day
  FROM (SELECT *, 'before' AS side FROM stg_transactions UNION ALL SELECT *, 'after' FROM ingest_transactions)
)
WHERE upper(status) = 'SUCCESS' AND day IS NOT NULL
GROUP BY day
HAVING volume_before <> volume_after OR value_before <> value_after
