-- The catalog as it stood at 2026-02-15 00:00 UTC.
WITH changes AS (
    SELECT * FROM catalog_changes WHERE changed_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00'
), state AS (
    SELECT dataset_id,
           arg_max_null({'seq': seq, 'changed_at': changed_at, 'name': "name", 'description': "description", 'owner': "owner", 'layer': "layer", 'format': "format", 'location': "location", 'schema': "schema", 'tags': "tags", 'properties': "properties", 'quality_score': "quality_score", 'record_count': "record_count", 'size_bytes': "size_bytes"}, seq) FILTER (WHERE action = 'register') AS reg,
           arg_max_null({'seq': seq, 'changed_at': changed_at}, seq) FILTER (WHERE action = 'update') AS upd,
           arg_max_null({'seq': seq, 'v': "name"}, seq) FILTER (WHERE action = 'update' AND list_contains(changed_fields, 'name')) AS "u_name",
           arg_max_null({'seq': seq, 'v': "description"}, seq) FILTER (WHERE action = 'update' AND list_contains(changed_fields, 'description')) AS "u_description",
           arg_max_null({'seq': seq, 'v': "owner"}, seq) FILTER (WHERE action = 'update' AND list_contains(changed_fields, 'owner')) AS "u_owner",
           arg_max_null({'seq': seq, 'v': "layer"}, seq) FILTER (WHERE action = 'update' AND list_contains(changed_fields, 'layer')) AS "u_layer",
           arg_max_null({'seq': seq, 'v': "format"}, seq) FILTER (WHERE action = 'update' AND list_contains(changed_fields, 'format')) AS "u_format",
           arg_max_null({'seq': seq, 'v': "location"}, seq) FILTER (WHERE action = 'update' AND list_contains(changed_fields, 'location')) AS "u_location",
           arg_max_null({'seq': seq, 'v': "schema"}, seq) FILTER (WHERE action = 'update' AND list_contains(changed_fields, 'schema')) AS "u_schema",
           arg_max_null({'seq': seq, 'v': "tags"}, seq) FILTER (WHERE action = 'update' AND list_contains(changed_fields, 'tags')) AS "u_tags",
           arg_max_null({'seq': seq, 'v': "properties"}, seq) FILTER (WHERE action = 'update' AND list_contains(changed_fields, 'properties')) AS "u_properties",
           arg_max_null({'seq': seq, 'v': "quality_score"}, seq) FILTER (WHERE action = 'update' AND list_contains(changed_fields, 'quality_score')) AS "u_quality_score",
           arg_max_null({'seq': seq, 'v': "record_count"}, seq) FILTER (WHERE action = 'update' AND list_contains(changed_fields, 'record_count')) AS "u_record_count",
           arg_max_null({'seq': seq, 'v': "size_bytes"}, seq) FILTER (WHERE action = 'update' AND list_contains(changed_fields, 'size_bytes')) AS "u_size_bytes"
    FROM changes GROUP BY dataset_id
), catalog AS (
    SELECT dataset_id,
           CASE WHEN "u_name".seq > reg.seq THEN "u_name".v ELSE coalesce(reg."name", '') END AS "name",
           CASE WHEN "u_description".seq > reg.seq THEN "u_description".v ELSE coalesce(reg."description", '') END AS "description",
           CASE WHEN "u_owner".seq > reg.seq THEN "u_owner".v ELSE coalesce(reg."owner", '') END AS "owner",
           CASE WHEN "u_layer".seq > reg.seq THEN "u_layer".v ELSE coalesce(reg."layer", '') END AS "layer",
           CASE WHEN "u_format".seq > reg.seq THEN "u_format".v ELSE coalesce(reg."format", '') END AS "format",
           CASE WHEN "u_location".seq > reg.seq THEN "u_location".v ELSE coalesce(reg."location", '') END AS "location",
           reg.changed_at AS created_at,
           CASE WHEN upd.seq > reg.seq THEN upd.changed_at ELSE reg.changed_at END AS updated_at,
           CASE WHEN "u_schema".seq > reg.seq THEN "u_schema".v ELSE coalesce(reg."schema", CAST(MAP {} AS MAP(VARCHAR, VARCHAR))) END AS "schema",
           CASE WHEN "u_tags".seq > reg.seq THEN "u_tags".v ELSE coalesce(reg.tags, CAST([] AS VARCHAR[])) END AS "tags",
           CASE WHEN "u_properties".seq > reg.seq THEN "u_properties".v ELSE coalesce(reg."properties", CAST(MAP {} AS MAP(VARCHAR, VARCHAR))) END AS "properties",
           CASE WHEN "u_quality_score".seq > reg.seq THEN "u_quality_score".v ELSE reg."quality_score" END AS "quality_score",
           CASE WHEN "u_record_count".seq > reg.seq THEN "u_record_count".v ELSE reg."record_count" END AS "record_count",
           CASE WHEN "u_size_bytes".seq > reg.seq THEN "u_size_bytes".v ELSE reg."size_bytes" END AS "size_bytes"
    FROM state WHERE reg IS NOT NULL
)
SELECT * FROM catalog
