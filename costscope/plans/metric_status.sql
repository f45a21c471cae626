-- Per VM and role: extension missing, no series, or OK.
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
),
present AS (
  SELECT DISTINCT lower(resource_id) AS rid, metric FROM metric_samples
  WHERE source = 'azure_monitor' AND value IS NOT NULL
    AND ts >= TIMESTAMPTZ '2024-06-17 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), vr AS (
  SELECT v.resource_id, v.rid, v.os, r.role FROM vm v
  CROSS JOIN (VALUES ('cpu'), ('mem_available'), ('mem_used')) r(role)
)
SELECT vr.resource_id, vr.role,
  CASE WHEN NOT ext.ok THEN 'Ext Not Installed' WHEN p.rid IS NULL THEN 'N/A' ELSE 'OK' END AS status
FROM vr JOIN ext ON ext.resource_id = vr.resource_id
LEFT JOIN roles ON roles.os = vr.os AND roles.role = vr.role
LEFT JOIN present p ON p.rid = vr.rid AND p.metric = roles.counter
