-- UserConnected statistics of the earliest 14-day period with data, us-east-1.
WITH ids AS (SELECT DISTINCT region, resource_id FROM aws_inventory WHERE kind = 'workspace' AND region = 'us-east-1'),
d AS (
  SELECT DISTINCT * FROM metric_samples
  WHERE source = 'cloudwatch' AND metric = 'UserConnected' AND value IS NOT NULL
    AND ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), p AS (
  SELECT region, resource_id, floor(epoch(ts - TIMESTAMPTZ '2024-06-01 00:00:00+00') / 1209600) AS period, avg(value) AS a, sum(value) AS s, max(value) AS mx, min(value) AS mn
  FROM d GROUP BY ALL
), f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY region, resource_id ORDER BY period) = 1)
SELECT ids.region, ids.resource_id AS workspace_id, f.a AS average, f.s AS sum, f.mx AS maximum, f.mn AS minimum
FROM ids LEFT JOIN f ON f.resource_id = ids.resource_id AND f.region = ids.region
