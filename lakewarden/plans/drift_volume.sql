-- Daily landed sales volume against the same weekday one week earlier.
WITH counts AS (
    SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day, count(*) AS current_records
    FROM raw_sales GROUP BY 1
)
SELECT c.landing_day, c.current_records, b.current_records AS baseline_records,
       round(100.0 * abs(c.current_records - b.current_records) / b.current_records, 2) AS change_pct,
       CASE WHEN b.current_records IS NOT NULL
            THEN abs(c.current_records - b.current_records) / b.current_records > 0.2 END AS drift_detected,
       20.0 AS threshold_pct
FROM counts c LEFT JOIN counts b ON b.landing_day = c.landing_day - INTERVAL 7 DAY
