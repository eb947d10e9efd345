-- The deliveries with a null key, a repeated key or an invalid number.
-- uses: key_violations, invalid_numbers
SELECT feed, delivery_no FROM key_violations UNION SELECT feed, delivery_no FROM invalid_numbers
