-- The days between the first and the last account opening that the staged calendar lacks.
-- uses: load_dim_accounts
SELECT * FROM (
  SELECT strftime(d, '%Y%m%d')::BIGINT AS date_id, d::DATE AS full_date,
    year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month,
    ['Januari', 'Februari', 'Maret', 'April', 'Mei', 'Juni',
     'Juli', 'Agustus', 'September', 'Oktober', 'November', 'Desember'][month(d)] AS month_name,
    week(d)::INTEGER AS week_of_year, day(d)::INTEGER AS day_of_month, isodow(d)::INTEGER AS day_of_week,
    ['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu'][isodow(d)] AS day_name,
    isodow(d) >= 6 AS is_weekend,
    strftime(d, '%m-%d') IN ('01-01', '05-01', '08-17', '12-25') AS is_holiday
  FROM (SELECT unnest(generate_series(min(open_date), max(open_date), INTERVAL 1 DAY)) AS d FROM load_dim_accounts)
) ANTI JOIN stg_dim_date USING (date_id)
