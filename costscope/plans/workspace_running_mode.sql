-- Hours with a connected user per WorkSpace over 30 days, and the cheaper billing mode.
WITH w AS (SELECT DISTINCT region, resource_id FROM aws_inventory WHERE kind = 'workspace'), used AS (
  SELECT region, resource_id, count(DISTINCT date_trunc('hour', ts)) FILTER (WHERE value > 0) AS hours
  FROM metric_samples
  WHERE source = 'cloudwatch' AND metric = 'UserConnected' AND value IS NOT NULL
    AND ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  GROUP BY ALL
)
SELECT w.region, w.resource_id AS workspace_id, hours AS connected_hours, 10 + 0.25 * hours AS hourly_cost,
  CASE WHEN hours IS NULL THEN NULL WHEN 10 + 0.25 * hours < 30 THEN 'hourly' ELSE 'monthly' END AS mode
FROM w LEFT JOIN used u ON u.region = w.region AND u.resource_id = w.resource_id
