-- The staged calendar, typed, with business days and month labels.
SELECT *, strftime(full_date, '%b %Y') AS month_year_label
FROM (SELECT * REPLACE (
  CASE WHEN full_date SIMILAR TO '\d{4}-\d\d-\d\d' AND full_date > '0001'
       THEN try_cast(full_date AS DATE) END AS full_date,
  coalesce(lower(is_weekend) = 'true', false) AS is_weekend,
  coalesce(lower(is_holiday) = 'true', false) AS is_holiday
), coalesce(lower(is_weekend) = 'false' AND lower(is_holiday) = 'false', false) AS is_business_day
FROM stg_dim_date)
