-- WorkSpaces with no connected user in the 30-day look-back, all regions.
WITH ids AS (SELECT DISTINCT region, resource_id FROM aws_inventory WHERE kind = 'workspace'),
d AS (
  SELECT DISTINCT * FROM metric_samples
  WHERE source = 'cloudwatch' AND metric = 'UserConnected' AND value IS NOT NULL
    AND ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), u AS (SELECT region, resource_id, count(*) AS n, max(value) AS peak FROM d GROUP BY ALL)
SELECT ids.region, ids.resource_id AS workspace_id, coalesce(u.n, 0) AS samples
FROM ids LEFT JOIN u ON u.region = ids.region AND u.resource_id = ids.resource_id
WHERE NOT coalesce(u.peak > 0, false)
