-- Latest run and run counts of every pipeline seen in runs or in metric labels.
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
           en.error_message, s.seq AS start_seq
    FROM s LEFT JOIN en ON s.execution_id = en.execution_id
), wanted AS (
    SELECT pipeline_name FROM h WHERE pipeline_name IS NOT NULL
    UNION
    SELECT labels['pipeline'] FROM metric_samples WHERE labels['pipeline'] IS NOT NULL
), latest AS (
    SELECT pipeline_name, execution_id, status,
           row_number() OVER (PARTITION BY pipeline_name ORDER BY start_time DESC, start_seq ASC) AS rn
    FROM h
), counts AS (
    SELECT pipeline_name, count(*) AS num_runs,
           count(*) FILTER (WHERE status = 'running') AS num_running,
           count(*) FILTER (WHERE status = 'success') AS num_success,
           count(*) FILTER (WHERE status = 'failure') AS num_failure,
           count(*) FILTER (WHERE status = 'partial_success') AS num_partial_success
    FROM h GROUP BY pipeline_name
)
SELECT w.pipeline_name, l.execution_id AS latest_execution_id, coalesce(l.status, 'no_executions') AS latest_status,
       coalesce(c.num_runs, 0) AS num_runs, coalesce(c.num_running, 0) AS num_running,
       coalesce(c.num_success, 0) AS num_success, coalesce(c.num_failure, 0) AS num_failure,
       coalesce(c.num_partial_success, 0) AS num_partial_success
FROM wanted w
LEFT JOIN latest l ON l.pipeline_name = w.pipeline_name AND l.rn = 1
LEFT JOIN counts c ON c.pipeline_name = w.pipeline_name
