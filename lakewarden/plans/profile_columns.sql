-- Per column of landed sales: type name, NULL and non-NULL counts, NULL percentages.
WITH counts AS (
    SELECT 'sales_id' AS column_name, 'long' AS data_type, count(*) - count(sales_id) AS null_count, count(sales_id) AS non_null_count FROM raw_sales
    UNION ALL
    SELECT 'customer_id' AS column_name, 'string' AS data_type, count(*) - count(customer_id) AS null_count, count(customer_id) AS non_null_count FROM raw_sales
    UNION ALL
    SELECT 'product_id' AS column_name, 'string' AS data_type, count(*) - count(product_id) AS null_count, count(product_id) AS non_null_count FROM raw_sales
    UNION ALL
    SELECT 'quantity' AS column_name, 'string' AS data_type, count(*) - count(quantity) AS null_count, count(quantity) AS non_null_count FROM raw_sales
    UNION ALL
    SELECT 'amount' AS column_name, 'double' AS data_type, count(*) - count(amount) AS null_count, count(amount) AS non_null_count FROM raw_sales
    UNION ALL
    SELECT 'sale_date' AS column_name, 'string' AS data_type, count(*) - count(sale_date) AS null_count, count(sale_date) AS non_null_count FROM raw_sales
    UNION ALL
    SELECT 'region' AS column_name, 'string' AS data_type, count(*) - count(region) AS null_count, count(region) AS non_null_count FROM raw_sales
    UNION ALL
    SELECT 'src_file' AS column_name, 'string' AS data_type, count(*) - count(src_file) AS null_count, count(src_file) AS non_null_count FROM raw_sales
    UNION ALL
    SELECT 'landed_at' AS column_name, 'timestamp' AS data_type, count(*) - count(landed_at) AS null_count, count(landed_at) AS non_null_count FROM raw_sales
)
SELECT column_name, data_type, null_count, non_null_count,
       coalesce(round(100.0 * null_count / nullif(null_count + non_null_count, 0), 2), 0.0) AS null_pct,
       coalesce(round(100.0 * null_count / nullif(non_null_count, 0), 2), 0.0) AS nulls_per_100_non_null
FROM counts
