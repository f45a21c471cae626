-- Operational instances whose peak CPU stays below 10 percent.
WITH dim AS (
  SELECT c.account_id, c.cloud_href, c.display_name AS cloud,
         CASE WHEN m.has_major THEN c.tenant_uid END AS cloud_account_id
  FROM clouds c JOIN (SELECT account_id, bool_or(lower(display_name) LIKE 'aws%' OR lower(display_name) LIKE 'azure%'
                                   OR lower(display_name) LIKE 'google%') AS has_major
        FROM clouds GROUP BY account_id) m ON m.account_id = c.account_id
),
t AS (SELECT DISTINCT ON (account_id, href) * FROM cloud_catalog WHERE kind = 'instance_type'),
inst AS (
  SELECT i.*, coalesce(nullif(a.name, ''), 'Unknown') AS account_name, d.cloud_account_id, d.cloud,
    coalesce(nullif(t.name, ''), 'Unknown') AS instance_type, CASE WHEN regexp_full_match(trim(t.memory), '[0-9]+(\.[0-9]+)?\s*(|[Kk][Bb]|[Mm][Bb]|[Gg][Bb]|[Tt][Bb])') THEN
    CAST(regexp_extract(trim(t.memory), '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) *
    CASE upper(trim(regexp_extract(trim(t.memory), '([A-Za-z]*)$', 1)))
      WHEN '' THEN 1048576.0 WHEN 'MB' THEN 1048576.0 WHEN 'KB' THEN 1024.0
      WHEN 'GB' THEN 1073741824.0 WHEN 'TB' THEN 1099511627776.0 END END AS bytes,
    coalesce(list_contains(list_transform(monitoring_metrics, lambda x: lower(x)), 'cpu-0:cpu-idle'), false) AS has_cpu,
    coalesce(list_contains(list_transform(monitoring_metrics, lambda x: lower(x)), 'memory:memory-used'), false) AS has_mem
  FROM (SELECT * FROM instances
        QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1) i
  JOIN accounts a ON a.account_id = i.account_id AND a.reachable
  LEFT JOIN dim d ON d.account_id = i.account_id AND d.cloud_href = i.cloud_href
  LEFT JOIN t ON t.account_id = i.account_id AND t.href = i.instance_type_href
), m AS (
  SELECT account_id, resource_id,
    min(value) FILTER (WHERE metric = 'cpu-0:cpu-idle') AS idle_min,
    avg(value) FILTER (WHERE metric = 'cpu-0:cpu-idle') AS idle_avg,
    count(value) FILTER (WHERE metric = 'cpu-0:cpu-idle') AS cpu_n,
    max(value) FILTER (WHERE metric = 'memory:memory-used') AS mem_max,
    avg(value) FILTER (WHERE metric = 'memory:memory-used') AS mem_avg,
    count(value) FILTER (WHERE metric = 'memory:memory-used') AS mem_n
  FROM (SELECT DISTINCT * FROM metric_samples
        WHERE source = 'agent' AND metric IN ('cpu-0:cpu-idle', 'memory:memory-used') AND value IS NOT NULL 
          AND ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00')
  GROUP BY account_id, resource_id
), u AS (
  SELECT inst.*, inst.name AS instance_name,
    CASE WHEN has_cpu THEN 100.0 - idle_min END AS cpu_max,
    CASE WHEN has_cpu THEN 100.0 - idle_avg END AS cpu_avg,
    CASE WHEN has_mem AND bytes IS NOT NULL THEN mem_max / nullif(bytes, 0) * 100.0 END AS memory_max,
    CASE WHEN has_mem AND bytes IS NOT NULL THEN mem_avg / nullif(bytes, 0) * 100.0 END AS memory_avg,
    greatest(CASE WHEN has_cpu THEN coalesce(cpu_n, 0) ELSE 0 END,
             CASE WHEN has_mem AND bytes IS NOT NULL THEN coalesce(mem_n, 0) ELSE 0 END) / 4320.0 AS metric_days
  FROM inst LEFT JOIN m ON m.account_id = inst.account_id AND m.resource_id = inst.href
)
SELECT account_id, href, instance_name, instance_type, cpu_max, cpu_avg, memory_max, metric_days FROM u
WHERE coalesce(lower(state) = 'operational', false) AND cpu_max IS NOT NULL AND cpu_max < 10
