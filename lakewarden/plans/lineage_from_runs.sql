-- A lineage edge for every run start with a source and a target.
SELECT 'default' AS graph_name, source AS source_id, target AS target_id, pipeline_name AS relationship_type,
       event_time AS created_at, MAP {'execution_id': execution_id} AS metadata
FROM run_events WHERE kind = 'start' AND source IS NOT NULL AND target IS NOT NULL
