-- Mean and max CPUUtilization per EC2 instance over the 14 days before 2024-07-01.
WITH ids AS (SELECT DISTINCT region, resource_id FROM aws_inventory WHERE kind = 'instance'),
d AS (
  SELECT DISTINCT * FROM metric_samples
  WHERE source = 'cloudwatch' AND metric = 'CPUUtilization' AND value IS NOT NULL
    AND ts >= TIMESTAMPTZ '2024-06-17 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT d.resource_id AS instance_id, avg(value) AS cpu_avg, max(value) AS cpu_max, d.region,
       TIMESTAMPTZ '2024-06-17 00:00:00+00' AS period_start
FROM d JOIN ids ON ids.region = d.region AND ids.resource_id = d.resource_id
GROUP BY d.region, d.resource_id
