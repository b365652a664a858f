-- Silver sales more than three sample standard deviations from their region's mean amount.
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
    SELECT *, TIMESTAMPTZ '2026-05-01 00:00:00+00' AS _transformation_time, 'sales_transformer' AS _transformer_name, 'silver' AS _target_layer
    FROM cleaned WHERE customer_id IS NOT NULL AND amount IS NOT NULL
), stats AS (
    SELECT region, avg(CAST(amount AS DOUBLE)) AS m, stddev_samp(CAST(amount AS DOUBLE)) AS sd, count(amount) AS n
    FROM silver GROUP BY region
)
SELECT s.sales_id, s.region, s.amount, t.m AS region_mean, t.sd AS region_stddev,
       (CAST(s.amount AS DOUBLE) - t.m) / t.sd AS z
FROM silver s JOIN stats t ON s.region IS NOT DISTINCT FROM t.region
WHERE t.n >= 2 AND t.sd > 0 AND s.amount IS NOT NULL AND abs(CAST(s.amount AS DOUBLE) - t.m) > 3 * t.sd
