-- Every walk from a customer with fraud that is shorter than its cluster, reduced to the best per customer.
-- uses: postings, contact_links, customer_contact_clusters
WITH RECURSIVE walks AS (
  SELECT customer_id, 0 AS distance, customer_id AS nearest_source_id, cluster_size FROM customer_contact_clusters
  WHERE customer_id IN (SELECT customer_id FROM postings WHERE is_fraud)
  UNION
  SELECT other_id, distance + 1, nearest_source_id, cluster_size
  FROM walks JOIN contact_links USING (customer_id) WHERE distance + 1 < cluster_size
)
SELECT * EXCLUDE (cluster_size) FROM walks
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, nearest_source_id) = 1
