-- Prechecked rollout plan: VMs lacking a working extension, by power state.
WITH v AS (
  SELECT *, CASE WHEN lower(os_type) = 'windows' THEN 'iaasdiagnostics'
                 WHEN lower(os_type) = 'linux' THEN 'linuxdiagnostic' END AS expected
  FROM azure_vms
), c AS (
  SELECT *, coalesce(len(list_filter(extensions, lambda e: lower(e.name) = expected
        AND lower(e.provisioning_state) = 'succeeded' AND length(e.public_settings) > 300)) > 0, false) AS ok
  FROM v
)
SELECT resource_id, name AS vm_name, resource_group, subscription_id,
  CASE WHEN coalesce(lower(power_status) = 'vm running', false) THEN 'install_then_reboot' ELSE 'powered_off' END
    AS action
FROM c WHERE NOT ok
