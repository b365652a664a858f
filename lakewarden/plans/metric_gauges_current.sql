-- Latest recorded value of every gauge series.
WITH keyed AS (
    SELECT seq, value, sample_time, name || CASE WHEN coalesce(cardinality(labels), 0) > 0 THEN '{' || array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || replace(replace(coalesce(e.value, ''), '\', '\\'), '"', '\"') || '"'), ',') || '}' ELSE '' END AS series_key
    FROM metric_samples WHERE metric_type = 'gauge'
)
SELECT series_key, arg_max_null(value, seq) AS value, arg_max_null(sample_time, seq) AS sample_time, count(*) AS num_samples
FROM keyed GROUP BY series_key
