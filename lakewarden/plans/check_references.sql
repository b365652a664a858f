-- Transactions whose customer id matches no landed customer id read as a number.
WITH parents AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(customer_id, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\n\x0B\f\r]*$', 1) AS BIGINT) AS id
    FROM raw_customers
)
SELECT 'raw_transactions' AS dataset_name, 'referential_integrity' AS validation_type, 'customer_id' AS target,
       count(*) AS total_records,
       count(*) FILTER (WHERE t.customer_id IS NOT NULL AND p.id IS NULL) AS violations,
       violations = 0 AS passed
FROM raw_transactions t LEFT JOIN parents p ON t.customer_id = p.id
