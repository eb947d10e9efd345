-- Staged accounts, typed, with their age up to closing or the reporting date.
SELECT *,
  coalesce(upper(status) = 'CLOSED', false) AS is_closed,
  year(age(coalesce(close_date, DATE '2026-02-28'), open_date))::SMALLINT AS account_age_years,
  CASE WHEN account_age_years < 1 THEN 'New (<1y)' WHEN account_age_years < 3 THEN 'Growing (1-3y)'
       WHEN account_age_years < 7 THEN 'Established (3-7y)' ELSE 'Loyal (7y+)' END AS tenure_segment
FROM (SELECT * REPLACE (
  CASE WHEN open_date SIMILAR TO '\d{4}-\d\d-\d\d' AND open_date > '0001'
       THEN try_cast(open_date AS DATE) END AS open_date,
  CASE WHEN close_date SIMILAR TO '\d{4}-\d\d-\d\d' AND close_date > '0001'
       THEN try_cast(close_date AS DATE) END AS close_date,
  try_cast(round(interest_rate, 2) AS DECIMAL(5, 2)) AS interest_rate
) FROM stg_accounts)
