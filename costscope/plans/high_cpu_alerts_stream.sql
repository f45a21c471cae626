-- 15-minute windows whose mean counted CPUUtilization exceeds 90 percent.
WITH d AS (
  SELECT DISTINCT *, time_bucket(INTERVAL 15 MINUTE, ts) AS w FROM metric_samples
  WHERE source = 'cloudwatch' AND metric = 'CPUUtilization' AND value IS NOT NULL
)
SELECT region, resource_id, w AS window_start, avg(value) AS cpu_avg, count(*) AS count
FROM d WHERE received_at <= w + INTERVAL 1500 SECOND
GROUP BY ALL HAVING avg(value) > 90
