-- Earliest timestamp with a value, and that value, per series.
SELECT resource_id, metric, min(ts) FILTER (WHERE value IS NOT NULL) AS first_ts,
       arg_min(value, ts) FILTER (WHERE value IS NOT NULL) AS first_value
FROM metric_samples GROUP BY resource_id, metric
