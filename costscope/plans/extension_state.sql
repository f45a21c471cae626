-- Expected diagnostics extension per VM, whether present and whether working.
WITH v AS (
  SELECT *, CASE WHEN lower(os_type) = 'windows' THEN 'IaaSDiagnostics'
                 WHEN lower(os_type) = 'linux' THEN 'LinuxDiagnostic' END AS expected
  FROM azure_vms
)
SELECT resource_id, expected,
  coalesce(len(list_filter(extensions, lambda e: lower(e.name) = lower(expected))) > 0, false) AS present,
  coalesce(len(list_filter(extensions, lambda e: lower(e.name) = lower(expected)
      AND lower(e.provisioning_state) = 'succeeded' AND length(e.public_settings) > 300)) > 0, false) AS installed
FROM v
