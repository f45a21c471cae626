-- Per Azure series: mean of minute averages, max of minute maxima, minutes with data.
WITH d AS (
  SELECT DISTINCT resource_id, metric, ts, value FROM metric_samples
  WHERE source = 'azure_monitor' AND value IS NOT NULL
    AND ts >= TIMESTAMPTZ '2024-06-17 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), mins AS (
  SELECT lower(resource_id) AS resource_id, metric, date_trunc('minute', ts) AS minute, avg(value) AS a,
         max(value) AS mx
  FROM d GROUP BY ALL
)
SELECT resource_id, metric, avg(a) AS mean_of_averages, max(mx) AS max_of_maxima, count(*) AS minutes
FROM mins GROUP BY ALL
