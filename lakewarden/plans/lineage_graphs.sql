-- Named graphs with their node, edge and dangling edge counts.
WITH reg AS (SELECT DISTINCT graph_name, entity_id FROM lineage_nodes),
names AS (SELECT graph_name FROM lineage_nodes UNION SELECT graph_name FROM lineage_edges),
dangling AS (
    SELECT e.graph_name, count(*) AS n FROM lineage_edges e
    WHERE NOT EXISTS (SELECT 1 FROM reg r WHERE r.graph_name = e.graph_name AND r.entity_id = e.source_id)
       OR NOT EXISTS (SELECT 1 FROM reg r WHERE r.graph_name = e.graph_name AND r.entity_id = e.target_id)
    GROUP BY e.graph_name
)
SELECT g.graph_name,
       (SELECT count(*) FROM reg r WHERE r.graph_name = g.graph_name) AS num_nodes,
       (SELECT count(*) FROM lineage_edges e WHERE e.graph_name = g.graph_name) AS num_edges,
       coalesce((SELECT n FROM dangling d WHERE d.graph_name = g.graph_name), 0) AS num_dangling_edges
FROM names g
