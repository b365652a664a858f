-- The current customer table: per numeric id, the newest landing of a cleaned row.
WITH cleaned AS (
    SELECT TRY_CAST(regexp_extract(customer_id, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\n\x0B\f\r]*$', 1) AS BIGINT) AS customer_id,
           trim(name, ' ') AS name, lower(trim(email, ' ')) AS email, phone, upper(trim(country, ' ')) AS country,
           created_date, landed_at
    FROM raw_customers
), kept AS (
    SELECT * FROM cleaned WHERE customer_id IS NOT NULL AND name IS NOT NULL
)
SELECT customer_id, name, email, phone, country, created_date, landed_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY landed_at DESC, name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST,
                 country ASC NULLS LAST, created_date ASC NULLS LAST) AS rn
    FROM kept
) WHERE rn = 1
