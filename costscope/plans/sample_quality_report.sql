-- Per source, metric and UTC day: rows, distinct rows, repeats, nulls, late arrivals, series.
WITH a AS (
  SELECT source, metric, CAST(ts AS DATE) AS day, count(*) AS rows FROM metric_samples GROUP BY ALL
), d AS (
  SELECT source, metric, CAST(ts AS DATE) AS day, count(*) AS distinct_rows,
    count(*) FILTER (WHERE value IS NULL) AS null_values,
    count(*) FILTER (WHERE epoch(received_at) - epoch(ts) > 3600) AS late,
    count(DISTINCT resource_id) AS series
  FROM (SELECT DISTINCT * FROM metric_samples) GROUP BY ALL
)
SELECT a.source, a.metric, a.day, a.rows, d.distinct_rows, a.rows - d.distinct_rows AS repeated, d.null_values,
       d.late, d.series
FROM a JOIN d ON a.source = d.source AND a.metric = d.metric AND a.day = d.day
