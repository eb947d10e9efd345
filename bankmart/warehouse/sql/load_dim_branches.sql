-- Staged branches, typed, with their completed years at the reporting date.
SELECT *, year(age(DATE '2026-02-28', open_date))::SMALLINT AS branch_age_years
FROM (SELECT * REPLACE (
  CASE WHEN open_date SIMILAR TO '\d{4}-\d\d-\d\d' AND open_date > '0001'
       THEN try_cast(open_date AS DATE) END AS open_date,
  coalesce(lower(is_active) = 'true', false) AS is_active
) FROM stg_branches)
