-- Azure guest samples tagged with their default-counter role.
WITH roles AS (
  SELECT * FROM (VALUES
    ('windows', 'cpu', '\Processor Information(_Total)\% Processor Time'),
    ('windows', 'mem_available', '\Memory\Available Bytes'),
    ('windows', 'mem_used', '\Memory\Committed Bytes'),
    ('linux', 'cpu', '\Processor\PercentProcessorTime'),
    ('linux', 'mem_available', '\Memory\AvailableMemory'),
    ('linux', 'mem_used', '\Memory\UsedMemory')) r(os, role, counter)
), vm AS (SELECT resource_id, lower(resource_id) AS rid, lower(os_type) AS os FROM azure_vms)
SELECT DISTINCT vm.resource_id, roles.role, s.ts, s.value
FROM (SELECT DISTINCT resource_id, metric, ts, value FROM metric_samples WHERE source = 'azure_monitor') s
JOIN vm ON vm.rid = lower(s.resource_id)
JOIN roles ON roles.os = vm.os AND roles.counter = s.metric
