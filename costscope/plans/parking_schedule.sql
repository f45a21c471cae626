-- Blocks of weekly hours in which an instance never reached 10 percent CPU.
WITH hours AS (
  SELECT account_id, resource_id, isodow(ts) AS weekday, hour(ts) AS h, max(100 - value) AS cpu_max
  FROM metric_samples
  WHERE source = 'agent' AND metric = 'cpu-0:cpu-idle' AND value IS NOT NULL
    AND ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  GROUP BY ALL HAVING max(100 - value) < 10
), blocks AS (
  SELECT *, h - row_number() OVER (PARTITION BY account_id, resource_id, weekday ORDER BY h) AS block FROM hours
)
SELECT account_id, resource_id, weekday, min(h) AS start_hour, max(h) + 1 AS end_hour, max(cpu_max) AS cpu_max
FROM blocks GROUP BY account_id, resource_id, weekday, block
