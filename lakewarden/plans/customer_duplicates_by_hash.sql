-- Fingerprints shared by two or more distinct silver customer ids.
WITH customers AS (
    WITH ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY landed_at DESC, name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST,
                     country ASC NULLS LAST, created_date ASC NULLS LAST, src_file ASC NULLS LAST) AS rn
        FROM raw_customers
    ), cleaned AS (
        SELECT TRY_CAST(regexp_extract(customer_id, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\n\x0B\f\r]*$', 1) AS BIGINT) AS customer_id,
               trim(name, ' ') AS name, lower(trim(email, ' ')) AS email, phone, upper(trim(country, ' ')) AS country,
               created_date, src_file, landed_at
        FROM ranked WHERE rn = 1
    )
    SELECT *, md5(concat_ws('|', name, email, country)) AS customer_hash
    FROM cleaned WHERE customer_id IS NOT NULL AND name IS NOT NULL
)
SELECT customer_hash, count(DISTINCT customer_id) AS num_customers,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM customers GROUP BY customer_hash HAVING count(DISTINCT customer_id) >= 2
