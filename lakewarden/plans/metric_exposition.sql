-- Latest value of every series, typed by the first sample of its metric name.
WITH keyed AS (
    SELECT seq, name, metric_type, value, name || CASE WHEN coalesce(cardinality(labels), 0) > 0 THEN '{' || array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '="' || replace(replace(coalesce(e.value, ''), '\', '\\'), '"', '\"') || '"'), ',') || '}' ELSE '' END AS series_key
    FROM metric_samples
), shown AS (
    SELECT seq, name, series_key,
           CASE WHEN metric_type = 'counter'
                THEN sum(value) OVER (PARTITION BY series_key, metric_type = 'counter' ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                ELSE value END AS value
    FROM keyed
), types AS (
    SELECT name, arg_min_null(metric_type, seq) AS metric_type FROM metric_samples GROUP BY name
)
SELECT s.name, t.metric_type, s.series_key, arg_max_null(s.value, s.seq) AS value
FROM shown s JOIN types t ON s.name = t.name
GROUP BY s.name, t.metric_type, s.series_key
