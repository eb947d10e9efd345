-- Every balance spelled out day by day, then added up by month. Interest is worked out in whole numbers.
-- uses: successes, load_dim_accounts
WITH balances AS (
  SELECT account_id, currency, interest_rate, greatest(balance_after, 0) AS earning, transaction_at::DATE AS since,
    least(lead(since) OVER (PARTITION BY account_id ORDER BY transaction_at, transaction_id) - 1,
          close_date, DATE '2025-12-31') AS through
  FROM successes JOIN load_dim_accounts USING (account_id)
  WHERE transaction_at IS NOT NULL AND balance_after IS NOT NULL
), months AS (
  SELECT account_id, date_trunc('month', day)::DATE AS month_start, currency, interest_rate,
    count(*)::INTEGER AS accrual_days, sum(earning)::DECIMAL(25, 2) AS earning_balance_sum
  FROM (SELECT *, since + unnest(range(through - since + 1))::INTEGER AS day FROM balances)
  GROUP BY ALL
), exact AS (
  SELECT *, (earning_balance_sum * 100)::HUGEINT * (interest_rate * 100)::HUGEINT AS product FROM months
)
SELECT * EXCLUDE (product),
  ((sign(product) * ((abs(product) + 1_825_000) // 3_650_000))::DECIMAL(25, 0) * 0.01)::DECIMAL(25, 2) AS interest
FROM exact
