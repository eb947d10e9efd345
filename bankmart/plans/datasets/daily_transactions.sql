-- Volume and value of successful transactions on each calendar day.
WITH per_day AS (
  SELECT date_id, count(*) AS postings, sum(amount) AS turnover
  FROM fact_transaction WHERE is_success GROUP BY date_id
)
SELECT full_date, week_of_year, month_year_label,
       sum(postings) AS tx_volume, cast(sum(turnover) AS decimal(25, 2)) AS tx_value
FROM per_day JOIN dim_date USING (date_id)
GROUP BY ALL
ORDER BY full_date NULLS LAST
