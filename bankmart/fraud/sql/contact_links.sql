-- Every ordered pair of customers with a phone or an e-mail address in common.
WITH contacts AS (
  SELECT customer_id, unnest(['phone', 'email']) AS kind, unnest([trim(phone, ' '), lower(trim(email, ' '))]) AS text
  FROM stg_customers
)
SELECT DISTINCT a.customer_id, b.customer_id AS other_id
FROM contacts a JOIN contacts b USING (kind, text) WHERE text <> '' AND a.customer_id <> b.customer_id
