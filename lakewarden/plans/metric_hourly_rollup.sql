-- Hourly rollups per series by sample time, NaN samples skipped.
WITH keyed AS (
    SELECT seq, metric_type, value, name || CASE WHEN coalesce(cardinality(labels), 0) > 0 THEN '{' || array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || replace(replace(coalesce(e.value, ''), '\', '\\'), '"', '\"') || '"'), ',') || '}' ELSE '' END AS series_key,
           time_bucket(INTERVAL 1 HOUR, sample_time) AS hour_start
    FROM metric_samples
), types AS (
    SELECT series_key, arg_min_null(metric_type, seq) AS metric_type FROM keyed GROUP BY series_key
)
SELECT k.series_key, t.metric_type, k.hour_start, count(*) AS num_samples, sum(value) AS sum_value,
       min(value) AS min_value, max(value) AS max_value, arg_max_null(value, seq) AS last_value
FROM keyed k JOIN types t ON k.series_key = t.series_key
WHERE lower(CAST(k.value AS VARCHAR)) <> 'nan'
GROUP BY k.series_key, t.metric_type, k.hour_start
