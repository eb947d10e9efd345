-- Successes per calendar day.
-- uses: successes, load_dim_date
SELECT full_date, week_of_year, month_year_label, count(*) AS tx_volume, sum(amount)::DECIMAL(25, 2) AS tx_value
FROM successes JOIN load_dim_date ON date_id = strftime(transaction_date, '%Y%m%d')::BIGINT
GROUP BY ALL ORDER BY full_date NULLS LAST
