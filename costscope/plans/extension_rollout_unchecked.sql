-- Unchecked rollout plan: running VMs without a working extension, and every non-running VM.
WITH v AS (
  SELECT *, CASE WHEN lower(os_type) = 'windows' THEN 'iaasdiagnostics'
                 WHEN lower(os_type) = 'linux' THEN 'linuxdiagnostic' END AS expected,
         coalesce(lower(power_status) = 'vm running', false) AS running
  FROM azure_vms
), c AS (
  SELECT *, coalesce(len(list_filter(extensions, lambda e: lower(e.name) = expected
        AND lower(e.provisioning_state) = 'succeeded' AND length(e.public_settings) > 300)) > 0, false) AS ok
  FROM v
)
SELECT resource_id, name AS vm_name, resource_group, subscription_id,
  CASE WHEN running THEN 'install_then_reboot' ELSE 'powered_off' END AS action
FROM c WHERE (running AND NOT ok) OR NOT running
