-- Per region: EC2 instances, those with CPU data, mean of their averages and peak CPU.
WITH ids AS (SELECT DISTINCT region, resource_id FROM aws_inventory WHERE kind = 'instance'),
d AS (
  SELECT DISTINCT * FROM metric_samples
  WHERE source = 'cloudwatch' AND metric = 'CPUUtilization' AND value IS NOT NULL
    AND ts >= TIMESTAMPTZ '2024-06-17 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), u AS (SELECT region, resource_id, avg(value) AS a, max(value) AS m FROM d GROUP BY ALL)
SELECT ids.region, count(*) AS instances, count(u.a) AS with_data, avg(u.a) AS mean_cpu_avg, max(u.m) AS peak_cpu
FROM ids LEFT JOIN u ON u.region = ids.region AND u.resource_id = ids.resource_id
GROUP BY ids.region
