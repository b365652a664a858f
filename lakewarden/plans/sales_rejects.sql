-- Landed sales rows that silver cleaning drops, with the reason.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY sales_id
        ORDER BY landed_at DESC, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
                 quantity ASC NULLS LAST, amount ASC NULLS LAST, sale_date ASC NULLS LAST,
                 region ASC NULLS LAST, src_file ASC NULLS LAST) AS rn
    FROM raw_sales
), judged AS (
    SELECT sales_id, customer_id, product_id, quantity, amount, sale_date, region, src_file, landed_at,
           CASE WHEN rn > 1 THEN 'duplicate'
                WHEN TRY_CAST(regexp_extract(customer_id, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\n\x0B\f\r]*$', 1) AS BIGINT) IS NULL THEN 'missing_customer'
                WHEN TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10, 2)) IS NULL THEN 'missing_amount'
           END AS reason
    FROM ranked
)
SELECT * FROM judged WHERE reason IS NOT NULL
