-- Staged customers, typed, with their age and bands. The salary is banded before it is rounded.
SELECT * EXCLUDE (exact_salary),
  year(age(DATE '2026-02-28', birth_date))::SMALLINT AS age,
  CASE WHEN credit_score < 580 THEN 'Poor' WHEN credit_score < 670 THEN 'Fair' WHEN credit_score < 740 THEN 'Good'
       WHEN credit_score < 800 THEN 'Very Good' ELSE 'Exceptional' END AS credit_score_segment,
  CASE WHEN exact_salary < 5_000_000 THEN 'Low' WHEN exact_salary < 15_000_000 THEN 'Lower Middle'
       WHEN exact_salary < 30_000_000 THEN 'Middle' WHEN exact_salary < 50_000_000 THEN 'Upper Middle'
       ELSE 'High' END AS salary_segment
FROM (SELECT * REPLACE (
  CASE WHEN birth_date SIMILAR TO '\d{4}-\d\d-\d\d' AND birth_date > '0001'
       THEN try_cast(birth_date AS DATE) END AS birth_date,
  CASE WHEN registration_date SIMILAR TO '\d{4}-\d\d-\d\d' AND registration_date > '0001'
       THEN try_cast(registration_date AS DATE) END AS registration_date,
  coalesce(lower(is_active) = 'true', false) AS is_active,
  try_cast(round(estimated_salary, 2) AS DECIMAL(15, 2)) AS estimated_salary
), estimated_salary AS exact_salary FROM stg_customers)
