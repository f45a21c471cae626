-- Per account and cloud: operational instances, those listing CPU/memory series, those reporting.
WITH i AS (
  SELECT * FROM instances
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
), rep AS (
  SELECT DISTINCT account_id, resource_id FROM metric_samples
  WHERE source = 'agent' AND metric IN ('cpu-0:cpu-idle', 'memory:memory-used') AND value IS NOT NULL
    AND ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT i.account_id, i.cloud_href, count(*) AS operational,
  count(*) FILTER (WHERE coalesce(list_contains(list_transform(monitoring_metrics, lambda x: lower(x)), 'cpu-0:cpu-idle'), false)) AS cpu_listed,
  count(*) FILTER (WHERE coalesce(list_contains(list_transform(monitoring_metrics, lambda x: lower(x)), 'memory:memory-used'), false)) AS memory_listed,
  count(rep.resource_id) AS reporting
FROM i LEFT JOIN rep ON rep.account_id = i.account_id AND rep.resource_id = i.href
WHERE lower(i.state) = 'operational'
GROUP BY i.account_id, i.cloud_href
