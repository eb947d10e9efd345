-- Customers per segment.
SELECT segment, count(*) AS customer_count FROM stg_customers GROUP BY ALL
