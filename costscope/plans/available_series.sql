-- Whether each current instance lists the CPU idle and memory used series.
WITH cur AS (
  SELECT * FROM instances
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
)
SELECT account_id, href,
  coalesce(list_contains(list_transform(monitoring_metrics, lambda x: lower(x)), 'cpu-0:cpu-idle'), false) AS has_cpu,
  coalesce(list_contains(list_transform(monitoring_metrics, lambda x: lower(x)), 'memory:memory-used'), false) AS has_memory
FROM cur
