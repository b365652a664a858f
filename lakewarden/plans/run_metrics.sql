-- Run counters, duration count and sum, and the last processed-records gauge per pipeline.
WITH starts AS (
    SELECT * FROM run_events WHERE kind = 'start'
), matched AS (
    SELECT e.seq, e.status, e.records_processed, e.event_time,
           arg_max_null(s.pipeline_name, s.seq) AS pipeline_name, arg_max_null(s.event_time, s.seq) AS start_time
    FROM run_events e JOIN starts s ON s.execution_id = e.execution_id AND s.seq < e.seq
    WHERE e.kind = 'end'
    GROUP BY e.seq, e.status, e.records_processed, e.event_time
)
SELECT pipeline_name, 'pipeline_started_total' AS metric_name, CAST(count(*) AS DOUBLE) AS value FROM starts GROUP BY 1
UNION ALL
SELECT pipeline_name, 'pipeline_' || status || '_total', CAST(count(*) AS DOUBLE) FROM matched GROUP BY pipeline_name, status
UNION ALL
SELECT pipeline_name, 'pipeline_duration_seconds_count', CAST(count(*) AS DOUBLE) FROM matched GROUP BY 1
UNION ALL
SELECT pipeline_name, 'pipeline_duration_seconds_sum', sum((epoch_us(event_time) - epoch_us(start_time)) / 1000000.0)
FROM matched GROUP BY 1
UNION ALL
SELECT pipeline_name, 'records_processed', CAST(arg_max(records_processed, seq) AS DOUBLE)
FROM matched WHERE records_processed > 0 GROUP BY 1
