-- Every sample in recording order, counters shown as running totals.
WITH keyed AS (
    SELECT seq, metric_type, value, sample_time, unit, name || CASE WHEN coalesce(cardinality(labels), 0) > 0 THEN '{' || array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || replace(replace(coalesce(e.value, ''), '\', '\\'), '"', '\"') || '"'), ',') || '}' ELSE '' END AS series_key
    FROM metric_samples
)
SELECT seq, series_key, metric_type,
       CASE WHEN metric_type = 'counter'
            THEN sum(value) OVER (PARTITION BY series_key, metric_type = 'counter' ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            ELSE value END AS value,
       sample_time, unit
FROM keyed
