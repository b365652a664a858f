-- NULL-rate drift of every landed sales column between the periods before and after 2026-02-15.
WITH marked AS (
    SELECT *, landed_at < TIMESTAMPTZ '2026-02-15 00:00:00+00' AS base FROM raw_sales
), counts AS (
    SELECT 'sales_id' AS column_name, count(*) FILTER (WHERE base) AS rows_b, count(*) FILTER (WHERE NOT base) AS rows_c, count(*) FILTER (WHERE base AND sales_id IS NULL) AS nulls_b, count(*) FILTER (WHERE NOT base AND sales_id IS NULL) AS nulls_c FROM marked
    UNION ALL
    SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE base) AS rows_b, count(*) FILTER (WHERE NOT base) AS rows_c, count(*) FILTER (WHERE base AND customer_id IS NULL) AS nulls_b, count(*) FILTER (WHERE NOT base AND customer_id IS NULL) AS nulls_c FROM marked
    UNION ALL
    SELECT 'product_id' AS column_name, count(*) FILTER (WHERE base) AS rows_b, count(*) FILTER (WHERE NOT base) AS rows_c, count(*) FILTER (WHERE base AND product_id IS NULL) AS nulls_b, count(*) FILTER (WHERE NOT base AND product_id IS NULL) AS nulls_c FROM marked
    UNION ALL
    SELECT 'quantity' AS column_name, count(*) FILTER (WHERE base) AS rows_b, count(*) FILTER (WHERE NOT base) AS rows_c, count(*) FILTER (WHERE base AND quantity IS NULL) AS nulls_b, count(*) FILTER (WHERE NOT base AND quantity IS NULL) AS nulls_c FROM marked
    UNION ALL
    SELECT 'amount' AS column_name, count(*) FILTER (WHERE base) AS rows_b, count(*) FILTER (WHERE NOT base) AS rows_c, count(*) FILTER (WHERE base AND amount IS NULL) AS nulls_b, count(*) FILTER (WHERE NOT base AND amount IS NULL) AS nulls_c FROM marked
    UNION ALL
    SELECT 'sale_date' AS column_name, count(*) FILTER (WHERE base) AS rows_b, count(*) FILTER (WHERE NOT base) AS rows_c, count(*) FILTER (WHERE base AND sale_date IS NULL) AS nulls_b, count(*) FILTER (WHERE NOT base AND sale_date IS NULL) AS nulls_c FROM marked
    UNION ALL
    SELECT 'region' AS column_name, count(*) FILTER (WHERE base) AS rows_b, count(*) FILTER (WHERE NOT base) AS rows_c, count(*) FILTER (WHERE base AND region IS NULL) AS nulls_b, count(*) FILTER (WHERE NOT base AND region IS NULL) AS nulls_c FROM marked
    UNION ALL
    SELECT 'src_file' AS column_name, count(*) FILTER (WHERE base) AS rows_b, count(*) FILTER (WHERE NOT base) AS rows_c, count(*) FILTER (WHERE base AND src_file IS NULL) AS nulls_b, count(*) FILTER (WHERE NOT base AND src_file IS NULL) AS nulls_c FROM marked
    UNION ALL
    SELECT 'landed_at' AS column_name, count(*) FILTER (WHERE base) AS rows_b, count(*) FILTER (WHERE NOT base) AS rows_c, count(*) FILTER (WHERE base AND landed_at IS NULL) AS nulls_b, count(*) FILTER (WHERE NOT base AND landed_at IS NULL) AS nulls_c FROM marked
), pcts AS (
    SELECT column_name,
           round(coalesce(100.0 * nulls_b / nullif(rows_b, 0), 0.0), 2) AS baseline_null_pct,
           coalesce(100.0 * nulls_c / nullif(rows_c, 0), 0.0) AS current_null_pct
    FROM counts
)
SELECT column_name, baseline_null_pct, current_null_pct,
       abs(current_null_pct - baseline_null_pct) / greatest(baseline_null_pct, 1.0) AS change_ratio,
       abs(current_null_pct - baseline_null_pct) / greatest(baseline_null_pct, 1.0) > 0.3 AS drift_detected
FROM pcts
