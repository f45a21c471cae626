-- Per VM and requested custom counter: mean of minute averages, or N/A.
WITH d AS (
  SELECT DISTINCT resource_id, metric, ts, value FROM metric_samples
  WHERE source = 'azure_monitor' AND value IS NOT NULL
    AND metric IN ('\LogicalDisk(_Total)\% Free Space', '\Network\BytesTransmitted')
    AND ts >= TIMESTAMPTZ '2024-06-17 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), mins AS (
  SELECT lower(resource_id) AS rid, metric, date_trunc('minute', ts) AS minute, avg(value) AS a FROM d GROUP BY ALL
), per AS (SELECT rid, metric, avg(a) AS average FROM mins GROUP BY ALL)
SELECT v.resource_id, n.metric, per.average, CASE WHEN per.average IS NULL THEN 'N/A' ELSE 'OK' END AS status
FROM azure_vms v CROSS JOIN (VALUES ('\LogicalDisk(_Total)\% Free Space'), ('\Network\BytesTransmitted')) n(metric)
LEFT JOIN per ON per.rid = lower(v.resource_id) AND per.metric = n.metric
