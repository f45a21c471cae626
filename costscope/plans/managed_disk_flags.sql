-- Managed-disk flag of each current instance on AzureRM clouds, N/A elsewhere.
WITH cur AS (
  SELECT * FROM instances
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
), c AS (
  SELECT DISTINCT ON (account_id, cloud_href) account_id, cloud_href, lower(display_name) AS n FROM clouds
)
SELECT i.account_id, i.href,
  CASE WHEN coalesce(c.n LIKE 'azurerm%', false) THEN
    CASE WHEN coalesce(length(i.attributes['root_volume_type_uid']) > 0, false) THEN 'True' ELSE 'False' END
  ELSE 'N/A' END AS arm_managed_disks
FROM cur i LEFT JOIN c ON i.account_id = c.account_id AND i.cloud_href = c.cloud_href
