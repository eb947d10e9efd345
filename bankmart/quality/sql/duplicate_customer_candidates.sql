-- All pairs of one birth date, compared one by one. DuckDB counts edits in bytes, so each pair's characters
-- are first mapped to single-byte ones.
-- uses: load_dim_customers
WITH people AS (
  SELECT customer_id, birth_date, regexp_replace(trim(lower(full_name), ' '), ' +', ' ', 'g') AS name
  FROM load_dim_customers WHERE name <> ''
), pairs AS (
  SELECT a.customer_id, b.customer_id AS other_customer_id, birth_date, a.name, b.name AS other_name,
    array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS alphabet,
    (SELECT string_agg(chr(code::INTEGER), '') FROM range(1, 128) codes(code)) AS single_bytes
  FROM people a JOIN people b USING (birth_date) WHERE a.customer_id < b.customer_id
)
SELECT customer_id, other_customer_id, birth_date, levenshtein(
  translate(name, alphabet, single_bytes), translate(other_name, alphabet, single_bytes)
)::INTEGER AS name_distance
FROM pairs WHERE name_distance <= 2
