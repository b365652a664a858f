-- Customer e-mail values containing no match of the address pattern.
SELECT 'raw_customers' AS dataset_name, 'pattern_check' AS validation_type, 'email' AS target,
       count(*) AS total_records,
       count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_matches(email, '^[^@\s]+@[^@\s]+\.[^@\s]+$')) AS violations,
       violations = 0 AS passed
FROM raw_customers
