-- Row and column count of the landed customer table.
SELECT 'raw_customers' AS dataset_name, count(*) AS row_count, 8 AS column_count FROM raw_customers
