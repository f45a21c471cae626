-- Per instance and UTC day: mean and peak busy CPU from the idle series.
SELECT account_id, resource_id, CAST(ts AS DATE) AS day, 100.0 - avg(value) AS cpu_avg, 100.0 - min(value) AS cpu_max,
       count(*) AS points
FROM (SELECT DISTINCT * FROM metric_samples
      WHERE source = 'agent' AND metric = 'cpu-0:cpu-idle' AND value IS NOT NULL)
GROUP BY ALL
