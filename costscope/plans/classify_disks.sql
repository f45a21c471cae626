-- Azure disk type, storage type, storage account and resource group per current volume.
WITH cur AS (
  SELECT * FROM volumes
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
), vt AS (
  SELECT DISTINCT ON (account_id, href) account_id, href, name FROM cloud_catalog WHERE kind = 'volume_type'
), pg AS (
  SELECT DISTINCT ON (account_id, href) account_id, href, attributes FROM cloud_catalog WHERE kind = 'placement_group'
), c AS (
  SELECT DISTINCT ON (account_id, cloud_href) account_id, cloud_href, lower(display_name) AS n FROM clouds
), j AS (
  SELECT v.*, c.n, vt.name AS vt_name, pg.href AS pg_found, pg.attributes AS pg_attrs
  FROM cur v
  LEFT JOIN c ON v.account_id = c.account_id AND v.cloud_href = c.cloud_href
  LEFT JOIN vt ON v.account_id = vt.account_id AND v.volume_type_link = vt.href
  LEFT JOIN pg ON v.account_id = pg.account_id AND v.placement_group_href = pg.href
), k AS (
  SELECT *, CASE
      WHEN n LIKE 'azurerm%' AND placement_group_href IS NOT NULL AND pg_found IS NOT NULL THEN 1
      WHEN n LIKE 'azurerm%' AND placement_group_href IS NOT NULL THEN 2
      WHEN n LIKE 'azurerm%' AND volume_type_link IS NOT NULL THEN 3
      WHEN n LIKE 'azurerm%' THEN 4
      WHEN n LIKE 'azure%' THEN 5
      ELSE 6 END AS case_no
  FROM j
)
SELECT account_id, href,
  CASE case_no WHEN 1 THEN 'Unmanaged' WHEN 2 THEN 'Unmanaged' WHEN 3 THEN 'Managed' WHEN 4 THEN 'Unknown'
               WHEN 5 THEN 'Unmanaged' ELSE 'N/A' END AS azure_disk_type,
  CASE case_no WHEN 1 THEN pg_attrs['account_type'] WHEN 2 THEN 'ERROR' WHEN 3 THEN vt_name
               WHEN 4 THEN 'Unknown' WHEN 5 THEN 'Classic' ELSE 'N/A' END AS azure_storage_type,
  CASE case_no WHEN 1 THEN placement_group_name WHEN 2 THEN placement_group_name WHEN 3 THEN 'N/A'
               WHEN 4 THEN 'Unknown' WHEN 5 THEN coalesce(nullif(placement_group_name, ''), 'Unknown')
               ELSE 'N/A' END AS azure_storage_account,
  CASE case_no WHEN 1 THEN pg_attrs['Resource Group'] WHEN 2 THEN 'Unknown' WHEN 3 THEN 'Unknown'
               WHEN 4 THEN 'Unknown' ELSE 'N/A' END AS azure_resource_group
FROM k
