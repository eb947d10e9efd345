-- Successes per day, week and month, each against the period before.
-- uses: successes
WITH periods AS (
  SELECT grain, date_trunc(grain, transaction_date)::DATE AS period_start,
    count(*) AS tx_volume, sum(amount)::DECIMAL(25, 2) AS tx_value
  FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM successes WHERE transaction_date IS NOT NULL)
  GROUP BY ALL
)
SELECT p.*, (p.tx_volume - q.tx_volume) / q.tx_volume AS volume_growth,
  (p.tx_value - q.tx_value)::DOUBLE / nullif(q.tx_value, 0)::DOUBLE AS value_growth
FROM periods p LEFT JOIN periods q ON q.grain = p.grain AND q.period_start = date_trunc(p.grain, p.period_start - 1)
