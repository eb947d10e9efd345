-- Every account held against every month from its opening on.
-- uses: load_dim_accounts
WITH lives AS (
  SELECT branch_id, product_name, date_trunc('month', open_date) AS opened_in,
    CASE WHEN close_date <= DATE '2026-02-28' THEN date_trunc('month', greatest(open_date, close_date)) END AS closed_in
  FROM load_dim_accounts WHERE open_date <= DATE '2026-02-28'
)
SELECT branch_id, product_name, month::DATE AS month_start,
  count(*) FILTER (opened_in = month) AS opened, count(*) FILTER (closed_in = month) AS closed,
  count(*) FILTER (closed_in IS NULL OR closed_in > month) AS open_at_end
FROM (SELECT *, unnest(generate_series(opened_in, TIMESTAMP '2026-02-01', INTERVAL 1 MONTH)) AS month FROM lives)
GROUP BY ALL
