-- Total memory from first used and available readings, mean used memory and its percent.
WITH roles AS (
  SELECT * FROM (VALUES
    ('windows', 'cpu', '\Processor Information(_Total)\% Processor Time'),
    ('windows', 'mem_available', '\Memory\Available Bytes'),
    ('windows', 'mem_used', '\Memory\Committed Bytes'),
    ('linux', 'cpu', '\Processor\PercentProcessorTime'),
    ('linux', 'mem_available', '\Memory\AvailableMemory'),
    ('linux', 'mem_used', '\Memory\UsedMemory')) r(os, role, counter)
), vm AS (SELECT resource_id, lower(resource_id) AS rid, lower(os_type) AS os FROM azure_vms), d AS (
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
)
SELECT u.resource_id, round_even((u.first_mx + a.first_mx) / 1073741824.0, 1) AS total_gb,
  u.mean_a / 1073741824.0 AS mean_used_gb,
  (u.mean_a / 1073741824.0) / nullif(round_even((u.first_mx + a.first_mx) / 1073741824.0, 1), 0) * 100.0 AS mem_pct
FROM per u JOIN per a ON a.resource_id = u.resource_id AND a.role = 'mem_available'
WHERE u.role = 'mem_used'
