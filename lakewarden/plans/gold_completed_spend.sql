-- Completed spend per customer over silver transactions.
WITH silver AS (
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
)
SELECT customer_id, CAST(sum(amount) AS DECIMAL(20, 2)) AS total_spent, count(transaction_id) AS num_transactions
FROM silver WHERE status = 'COMPLETED' GROUP BY customer_id
