-- Every silver customer with its completed spend and count, zero when it has none.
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
), txns AS (
    WITH ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY landed_at DESC, customer_id ASC NULLS LAST, amount ASC NULLS LAST, status ASC NULLS LAST,
                     transaction_date ASC NULLS LAST, channel ASC NULLS LAST, src_file ASC NULLS LAST) AS rn
        FROM raw_transactions
    ), cleaned AS (
        SELECT transaction_id, customer_id, TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10, 2)) AS amount,
               upper(trim(status, ' ')) AS status, transaction_date, upper(trim(channel, ' ')) AS channel,
               src_file, landed_at
        FROM ranked WHERE rn = 1
    )
    SELECT * FROM cleaned
    WHERE customer_id IS NOT NULL AND amount > 0 AND status IN ('COMPLETED', 'PENDING', 'FAILED')
), spend AS (
    SELECT customer_id, sum(amount) AS total_spent, count(transaction_id) AS num_transactions
    FROM txns WHERE status = 'COMPLETED' GROUP BY customer_id
)
SELECT c.customer_id, c.name, c.email, c.country, c.customer_hash,
       CAST(coalesce(s.total_spent, 0) AS DECIMAL(20, 2)) AS total_spent,
       coalesce(s.num_transactions, 0) AS num_transactions
FROM customers c LEFT JOIN spend s ON c.customer_id = s.customer_id
