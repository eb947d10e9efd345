-- The delivered numbers that do not convert.
-- uses: invalid_numbers
SELECT * EXCLUDE (delivery_no) FROM invalid_numbers
