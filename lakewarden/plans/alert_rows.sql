-- Alerts: failed runs, and landing days of landed sales scoring below 80.
WITH h AS (
    WITH starts AS (
        SELECT *, row_number() OVER (PARTITION BY execution_id ORDER BY seq DESC) AS rn
        FROM run_events WHERE kind = 'start'
    ), s AS (
        SELECT * FROM starts WHERE rn = 1
    ), ends AS (
        SELECT e.*, row_number() OVER (PARTITION BY e.execution_id ORDER BY e.seq DESC) AS rn
        FROM run_events e JOIN s ON e.execution_id = s.execution_id AND e.kind = 'end' AND e.seq > s.seq
    ), en AS (
        SELECT * FROM ends WHERE rn = 1
    )
    SELECT s.execution_id, s.pipeline_name,
           CASE WHEN en.seq IS NULL THEN 'running' ELSE en.status END AS status,
           s.event_time AS start_time, en.event_time AS end_time,
           (epoch_us(en.event_time) - epoch_us(s.event_time)) / 1000000.0 AS duration_seconds,
           s.source, s.target,
           CASE WHEN en.seq IS NULL THEN 0 ELSE en.records_processed END AS records_processed,
           CASE WHEN en.seq IS NULL THEN 0 ELSE en.records_failed END AS records_failed,
           en.error_message
    FROM s LEFT JOIN en ON s.execution_id = en.execution_id
), trend AS (
    WITH days AS (
        SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day, *
        FROM raw_sales
    ), checks AS (
        SELECT landing_day,
               CASE WHEN count(*) FILTER (WHERE sales_id IS NULL OR customer_id IS NULL OR amount IS NULL) = 0 THEN 1 ELSE 0 END
             + CASE WHEN count(*) = count(DISTINCT sales_id) + CASE WHEN count(*) > count(sales_id) THEN 1 ELSE 0 END THEN 1 ELSE 0 END
             + CASE WHEN count(*) FILTER (WHERE amount IS NOT NULL AND (lower(CAST(amount AS VARCHAR)) = 'nan' OR amount < 0 OR amount > 1000000)) = 0 THEN 1 ELSE 0 END
               AS checks_passed
        FROM days GROUP BY landing_day
    ), scored AS (
        SELECT landing_day, checks_passed, round(100.0 * checks_passed / 3, 2) AS quality_score FROM checks
    )
    SELECT landing_day, checks_passed, quality_score,
           quality_score - lag(quality_score) OVER (ORDER BY landing_day) AS score_change
    FROM scored
)
SELECT 'run_failure' AS alert_type, execution_id AS subject, pipeline_name, end_time AS alert_time,
       regexp_extract(error_message, '^[^\n]*', 0) AS detail
FROM h WHERE status = 'failure'
UNION ALL
SELECT 'low_quality', 'raw_sales', CAST(NULL AS VARCHAR),
       CAST(landing_day AS TIMESTAMP) AT TIME ZONE 'UTC', printf('%.2f', quality_score)
FROM trend WHERE quality_score < 80
