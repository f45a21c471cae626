-- One-minute roll-ups of Azure guest counters, ids lower-cased.
WITH d AS (
  SELECT DISTINCT resource_id, metric, ts, value FROM metric_samples
  WHERE source = 'azure_monitor' AND value IS NOT NULL
)
SELECT lower(resource_id) AS resource_id, metric, date_trunc('minute', ts) AS minute,
  avg(value) AS average, max(value) AS maximum, min(value) AS minimum, sum(value) AS sum, count(value) AS count
FROM d GROUP BY ALL
