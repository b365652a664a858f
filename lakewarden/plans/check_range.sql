-- Transaction amounts outside 0.01 to 100000 (NaN fails, NULL passes).
SELECT 'raw_transactions' AS dataset_name, 'range_check' AS validation_type, 'amount' AS target,
       count(*) AS total_records,
       count(*) FILTER (WHERE amount IS NOT NULL AND (lower(CAST(amount AS VARCHAR)) = 'nan' OR amount < 0.01 OR amount > 100000)) AS violations,
       violations = 0 AS passed
FROM raw_transactions
