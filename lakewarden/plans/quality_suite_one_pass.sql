-- The mixed transaction suite: one result row per check.
WITH t AS (SELECT * FROM raw_transactions), n AS (SELECT count(*) AS total FROM t)
SELECT 'raw_transactions' AS dataset_name, validation_type, target, total AS total_records, violations,
       violations = 0 AS passed
FROM n, (
    SELECT 'null_check' AS validation_type, 'transaction_id' AS target,
           count(*) FILTER (WHERE transaction_id IS NULL) AS violations FROM t
    UNION ALL
    SELECT 'null_check', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM t
    UNION ALL
    SELECT 'duplicates_check', 'transaction_id',
           count(*) - (count(DISTINCT transaction_id) + CASE WHEN count(*) > count(transaction_id) THEN 1 ELSE 0 END) FROM t
    UNION ALL
    SELECT 'range_check', 'amount',
           count(*) FILTER (WHERE amount IS NOT NULL AND (lower(CAST(amount AS VARCHAR)) = 'nan' OR amount < 0.01 OR amount > 100000)) FROM t
    UNION ALL
    SELECT 'pattern_check', 'channel',
           count(*) FILTER (WHERE channel IS NOT NULL AND NOT regexp_matches(channel, '^(online|mobile|in-store|api)$')) FROM t
    UNION ALL
    SELECT 'custom', 'status IS NOT NULL OR channel IS NOT NULL',
           count(*) FILTER (WHERE status IS NULL AND channel IS NULL) FROM t
) AS checks
