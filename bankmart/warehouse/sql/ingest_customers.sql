-- Staged customers, each replaced by its last accepted line if it has one, and the new ones.
-- uses: accepted_customers
SELECT * FROM stg_customers ANTI JOIN accepted_customers USING (customer_id)
UNION ALL
SELECT * EXCLUDE (delivery_no) FROM accepted_customers
QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY customer_id)
