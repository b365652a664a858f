-- The latest registration of every lineage node.
SELECT graph_name, entity_id, entity_type, name, asset_type, properties, created_at, seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY graph_name, entity_id ORDER BY seq DESC) AS rn FROM lineage_nodes
) WHERE rn = 1
