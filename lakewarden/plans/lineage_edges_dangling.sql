-- Edges with an endpoint never registered in their graph.
WITH reg AS (SELECT DISTINCT graph_name, entity_id FROM lineage_nodes), marked AS (
    SELECT e.*,
           EXISTS (SELECT 1 FROM reg r WHERE r.graph_name = e.graph_name AND r.entity_id = e.source_id) AS s_ok,
           EXISTS (SELECT 1 FROM reg r WHERE r.graph_name = e.graph_name AND r.entity_id = e.target_id) AS t_ok
    FROM lineage_edges e
)
SELECT seq, graph_name, source_id, target_id, relationship_type,
       CASE WHEN NOT s_ok AND NOT t_ok THEN 'both' WHEN NOT s_ok THEN 'source' ELSE 'target' END AS missing_end
FROM marked WHERE NOT (s_ok AND t_ok)
