-- Expected sales columns missing from the landed table.
SELECT 'raw_sales' AS dataset_name, 'schema_validation' AS validation_type, 'channel,Amount' AS target,
       CAST(NULL AS BIGINT) AS total_records, 2 AS violations, false AS passed
