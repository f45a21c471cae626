-- Per Azure VM: CPU, used memory and inferred memory percent over the 14 days before 2024-07-01.
WITH roles AS (
  SELECT * FROM (VALUES
    ('windows', 'cpu', '\Processor Information(_Total)\% Processor Time'),
    ('windows', 'mem_available', '\Memory\Available Bytes'),
    ('windows', 'mem_used', '\Memory\Committed Bytes'),
    ('linux', 'cpu', '\Processor\PercentProcessorTime'),
    ('linux', 'mem_available', '\Memory\AvailableMemory'),
    ('linux', 'mem_used', '\Memory\UsedMemory')) r(os, role, counter)
), vm AS (SELECT resource_id, lower(resource_id) AS rid, lower(os_type) AS os FROM azure_vms), ext AS (
  SELECT resource_id, coalesce(len(list_filter(extensions, lambda e: lower(e.name) = (CASE WHEN lower(os_type) = 'windows'
      THEN 'iaasdiagnostics' WHEN lower(os_type) = 'linux' THEN 'linuxdiagnostic' END)
      AND lower(e.provisioning_state) = 'succeeded' AND length(e.public_settings) > 300)) > 0, false) AS ok
  FROM azure_vms
), d AS (
  SELECT DISTINCT resource_id, metric, ts, value FROM metric_samples
  WHERE source = 'azure_monitor' AND value IS NOT NULL
    AND ts >= TIMESTAMPTZ '2024-06-17 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), mins AS (
  SELECT lower(resource_id) AS rid, metric, date_trunc('minute', ts) AS minute, avg(value) AS a, max(value) AS mx
  FROM d GROUP BY ALL
), rm AS (
  SELECT vm.resource_id, roles.role, mins.* FROM mins JOIN vm ON vm.rid = mins.rid
  JOIN roles ON roles.os = vm.os AND roles.counter = mins.metric
), per AS (
  SELECT resource_id, role, avg(a) AS mean_a, sum(a) AS sum_a, max(mx) AS max_mx, arg_min(mx, minute) AS first_mx,
         count(*) AS n
  FROM rm GROUP BY ALL
),
s AS (SELECT DISTINCT ON (lower(subscription_id)) lower(subscription_id) AS sid, name FROM subscriptions)
SELECT s.name AS subscription_name, v.subscription_id, v.name AS vm_name, v.resource_id, v.location AS region,
  '6/17/2024 - 7/1/2024' AS timespan,
  CASE WHEN ext.ok THEN cpu.mean_a END AS avg_cpu,
  CASE WHEN ext.ok THEN cpu.max_mx END AS max_cpu,
  CASE WHEN ext.ok THEN (mu.mean_a / 1073741824.0)
      / nullif(round_even((mu.first_mx + ma.first_mx) / 1073741824.0, 1), 0) * 100.0 END AS avg_mem_used_pct,
  CASE WHEN ext.ok THEN mu.mean_a / 1073741824.0 END AS avg_mem_used_gb,
  CASE WHEN ext.ok THEN mu.max_mx / 1073741824.0 END AS max_mem_used_gb,
  CASE WHEN NOT ext.ok THEN 'Ext Not Installed' WHEN cpu.n IS NULL THEN 'N/A' ELSE 'OK' END AS status
FROM azure_vms v JOIN ext ON ext.resource_id = v.resource_id
LEFT JOIN s ON s.sid = lower(v.subscription_id)
LEFT JOIN per cpu ON cpu.resource_id = v.resource_id AND cpu.role = 'cpu'
LEFT JOIN per mu ON mu.resource_id = v.resource_id AND mu.role = 'mem_used'
LEFT JOIN per ma ON ma.resource_id = v.resource_id AND ma.role = 'mem_available'
