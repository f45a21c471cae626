-- Usable, non-zero and null points per series, repeats once.
WITH d AS (SELECT DISTINCT * FROM metric_samples)
SELECT resource_id, metric, count(value) AS points,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> 0) AS points_nonzero,
       count(*) FILTER (WHERE value IS NULL) AS null_points
FROM d GROUP BY resource_id, metric
