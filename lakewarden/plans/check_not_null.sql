-- NULL counts of the required transaction columns.
SELECT 'raw_transactions' AS dataset_name, 'null_check' AS validation_type, t.target, count(*) AS total_records,
       count(*) FILTER (WHERE CASE t.target WHEN 'transaction_id' THEN transaction_id IS NULL
                                            WHEN 'customer_id' THEN customer_id IS NULL
                                            WHEN 'amount' THEN amount IS NULL
                                            ELSE status IS NULL END) AS violations,
       violations = 0 AS passed
FROM raw_transactions,
     (VALUES ('transaction_id'), ('customer_id'), ('amount'), ('status')) AS t(target)
GROUP BY t.target
