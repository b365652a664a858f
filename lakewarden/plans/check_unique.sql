-- Surplus landed sales rows over sales_id, NULL being one key value.
SELECT 'raw_sales' AS dataset_name, 'duplicates_check' AS validation_type, 'sales_id' AS target,
       count(*) AS total_records,
       count(*) - (count(DISTINCT sales_id) + CASE WHEN count(*) > count(sales_id) THEN 1 ELSE 0 END) AS violations,
       violations = 0 AS passed
FROM raw_sales
