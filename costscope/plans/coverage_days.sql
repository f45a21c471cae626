-- Days of monitoring data per current instance from its point counts.
WITH cur AS (
  SELECT * FROM instances
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
), t AS (
  SELECT DISTINCT ON (account_id, href) * FROM cloud_catalog WHERE kind = 'instance_type'
), inst AS (
  SELECT i.*, CASE WHEN regexp_full_match(trim(t.memory), '[0-9]+(\.[0-9]+)?\s*(|[Kk][Bb]|[Mm][Bb]|[Gg][Bb]|[Tt][Bb])') THEN
    CAST(regexp_extract(trim(t.memory), '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) *
    CASE upper(trim(regexp_extract(trim(t.memory), '([A-Za-z]*)$', 1)))
      WHEN '' THEN 1048576.0 WHEN 'MB' THEN 1048576.0 WHEN 'KB' THEN 1024.0
      WHEN 'GB' THEN 1073741824.0 WHEN 'TB' THEN 1099511627776.0 END END AS bytes,
    coalesce(list_contains(list_transform(monitoring_metrics, lambda x: lower(x)), 'cpu-0:cpu-idle'), false) AS has_cpu,
    coalesce(list_contains(list_transform(monitoring_metrics, lambda x: lower(x)), 'memory:memory-used'), false) AS has_mem
  FROM cur i LEFT JOIN t ON i.account_id = t.account_id AND i.instance_type_href = t.href
), m AS (
  SELECT account_id, resource_id,
    count(*) FILTER (WHERE metric = 'cpu-0:cpu-idle') AS cpu_n,
    count(*) FILTER (WHERE metric = 'memory:memory-used') AS mem_n
  FROM (SELECT DISTINCT * FROM metric_samples
        WHERE source = 'agent' AND metric IN ('cpu-0:cpu-idle', 'memory:memory-used') AND value IS NOT NULL
          AND ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00')
  GROUP BY account_id, resource_id
), p AS (
  SELECT inst.account_id, inst.href,
    CASE WHEN has_cpu THEN coalesce(m.cpu_n, 0) ELSE 0 END AS cpu_points,
    CASE WHEN has_mem AND bytes IS NOT NULL THEN coalesce(m.mem_n, 0) ELSE 0 END AS mem_points
  FROM inst LEFT JOIN m ON m.account_id = inst.account_id AND m.resource_id = inst.href
)
SELECT account_id, href, cpu_points, mem_points, greatest(cpu_points, mem_points) / 4320.0 AS metric_days FROM p
