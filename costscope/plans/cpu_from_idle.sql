-- Busy CPU percent from the idle series per monitored instance.
WITH d AS (
  SELECT DISTINCT * FROM metric_samples
  WHERE source = 'agent' AND metric = 'cpu-0:cpu-idle' AND value IS NOT NULL
    AND ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT account_id, resource_id, 100.0 - min(value) AS cpu_max, 100.0 - avg(value) AS cpu_avg,
       count(value) AS points
FROM d GROUP BY account_id, resource_id
