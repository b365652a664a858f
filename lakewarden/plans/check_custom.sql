-- Silver sales rows for which the rule amount <= quantity * 10000 is false.
WITH silver AS (
    -- without a customer or an amount removed (audit columns left out).
    WITH ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY sales_id
            ORDER BY landed_at DESC, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
                     quantity ASC NULLS LAST, amount ASC NULLS LAST, sale_date ASC NULLS LAST,
                     region ASC NULLS LAST, src_file ASC NULLS LAST) AS rn
        FROM raw_sales
    ), cleaned AS (
        SELECT sales_id,
               TRY_CAST(regexp_extract(customer_id, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\n\x0B\f\r]*$', 1) AS BIGINT) AS customer_id,
               upper(trim(product_id, ' ')) AS product_id,
               TRY_CAST(regexp_extract(quantity, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\n\x0B\f\r]*$', 1) AS INTEGER) AS quantity,
               TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10, 2)) AS amount,
               sale_date,
               trim(region, ' ') AS region,
               src_file,
               landed_at
        FROM ranked WHERE rn = 1
    )
    SELECT * FROM cleaned WHERE customer_id IS NOT NULL AND amount IS NOT NULL
)
SELECT 'silver_sales' AS dataset_name, 'custom' AS validation_type, 'amount <= quantity * 10000' AS target,
       count(*) AS total_records,
       count(*) FILTER (WHERE NOT (amount <= CAST(quantity AS BIGINT) * 10000)) AS violations,
       violations = 0 AS passed
FROM silver
