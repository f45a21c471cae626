-- Compute resources of the platform, AWS exports and Azure listings in one table.
SELECT 'platform' AS origin, account_id AS scope, href AS resource_key, state FROM (
  SELECT * FROM instances
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1)
UNION ALL
SELECT DISTINCT 'aws_' || kind, region, resource_id, state FROM aws_inventory WHERE kind IN ('instance', 'workspace')
UNION ALL
SELECT 'azure', subscription_id, resource_id, power_status FROM azure_vms
