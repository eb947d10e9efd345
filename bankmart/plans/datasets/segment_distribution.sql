-- All customers, active or not, by segment.
SELECT segment, count(*) AS customer_count FROM dim_customers GROUP BY ALL
