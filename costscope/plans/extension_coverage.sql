-- Whether each VM has a working diagnostics extension for its OS.
WITH v AS (
  SELECT *, CASE WHEN lower(os_type) = 'windows' THEN 'iaasdiagnostics'
                 WHEN lower(os_type) = 'linux' THEN 'linuxdiagnostic' END AS expected
  FROM azure_vms
)
SELECT resource_id, name, resource_group, subscription_id,
  coalesce(len(list_filter(extensions, lambda e: lower(e.name) = expected
      AND lower(e.provisioning_state) = 'succeeded' AND length(e.public_settings) > 300)) > 0, false)
    AS extension_installed
FROM v
