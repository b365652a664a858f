-- Exact distinct counts of every column of landed sales, NULL counting as one value.
SELECT 'sales_id' AS column_name, count(DISTINCT sales_id) + CASE WHEN count(*) > count(sales_id) THEN 1 ELSE 0 END AS distinct_count, false AS is_approx FROM raw_sales
UNION ALL
SELECT 'customer_id' AS column_name, count(DISTINCT customer_id) + CASE WHEN count(*) > count(customer_id) THEN 1 ELSE 0 END AS distinct_count, false AS is_approx FROM raw_sales
UNION ALL
SELECT 'product_id' AS column_name, count(DISTINCT product_id) + CASE WHEN count(*) > count(product_id) THEN 1 ELSE 0 END AS distinct_count, false AS is_approx FROM raw_sales
UNION ALL
SELECT 'quantity' AS column_name, count(DISTINCT quantity) + CASE WHEN count(*) > count(quantity) THEN 1 ELSE 0 END AS distinct_count, false AS is_approx FROM raw_sales
UNION ALL
SELECT 'amount' AS column_name, count(DISTINCT amount) + CASE WHEN count(*) > count(amount) THEN 1 ELSE 0 END AS distinct_count, false AS is_approx FROM raw_sales
UNION ALL
SELECT 'sale_date' AS column_name, count(DISTINCT sale_date) + CASE WHEN count(*) > count(sale_date) THEN 1 ELSE 0 END AS distinct_count, false AS is_approx FROM raw_sales
UNION ALL
SELECT 'region' AS column_name, count(DISTINCT region) + CASE WHEN count(*) > count(region) THEN 1 ELSE 0 END AS distinct_count, false AS is_approx FROM raw_sales
UNION ALL
SELECT 'src_file' AS column_name, count(DISTINCT src_file) + CASE WHEN count(*) > count(src_file) THEN 1 ELSE 0 END AS distinct_count, false AS is_approx FROM raw_sales
UNION ALL
SELECT 'landed_at' AS column_name, count(DISTINCT landed_at) + CASE WHEN count(*) > count(landed_at) THEN 1 ELSE 0 END AS distinct_count, false AS is_approx FROM raw_sales
