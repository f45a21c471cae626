-- Unattached, non-image current volumes of reachable accounts with Azure disk class and tags.
WITH dim AS (
  SELECT c.account_id, c.cloud_href, coalesce(nullif(a.name, ''), 'Unknown') AS account_name,
         c.display_name AS cloud, CASE WHEN m.has_major THEN c.tenant_uid END AS cloud_account_id,
         c.tenant_uid, c.links
  FROM clouds c JOIN accounts a ON a.account_id = c.account_id AND a.reachable
  JOIN (SELECT account_id, bool_or(lower(display_name) LIKE 'aws%' OR lower(display_name) LIKE 'azure%'
                                   OR lower(display_name) LIKE 'google%') AS has_major
        FROM clouds GROUP BY account_id) m ON m.account_id = c.account_id
), tl AS (
  SELECT account_id, resource_href, list(name ORDER BY pos) AS tags
  FROM (SELECT DISTINCT account_id, resource_href, pos, name FROM resource_tags) GROUP BY ALL
),
cur AS (
  SELECT * FROM volumes
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
), vt AS (
  SELECT DISTINCT ON (account_id, href) account_id, href, name FROM cloud_catalog WHERE kind = 'volume_type'
), pg AS (
  SELECT DISTINCT ON (account_id, href) account_id, href, attributes FROM cloud_catalog WHERE kind = 'placement_group'
), j AS (
  SELECT v.*, d.account_name, d.cloud_account_id, d.cloud, lower(d.cloud) AS n, vt.name AS vt_name,
         pg.href AS pg_found, pg.attributes AS pg_attrs
  FROM cur v
  JOIN dim d ON d.account_id = v.account_id AND d.cloud_href = v.cloud_href
    AND len(list_filter(d.links, lambda l: l.rel = 'volumes')) > 0
  LEFT JOIN vt ON v.account_id = vt.account_id AND v.volume_type_link = vt.href
  LEFT JOIN pg ON v.account_id = pg.account_id AND v.placement_group_href = pg.href
  WHERE lower(v.status) = 'available'
    AND coalesce(NOT contains(lower(v.resource_uid), 'system@microsoft.compute/images/'), true)
    AND coalesce(NOT contains(lower(v.resource_uid), '@images'), true)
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
SELECT k.account_id, account_name, cloud_account_id, cloud, k.name AS volume_name, description, resource_uid,
  volume_type_href, iops, size, status,
  CASE case_no WHEN 1 THEN 'Unmanaged' WHEN 2 THEN 'Unmanaged' WHEN 3 THEN 'Managed' WHEN 4 THEN 'Unknown'
               WHEN 5 THEN 'Unmanaged' ELSE 'N/A' END AS azure_disk_type,
  CASE case_no WHEN 1 THEN pg_attrs['account_type'] WHEN 2 THEN 'ERROR' WHEN 3 THEN vt_name
               WHEN 4 THEN 'Unknown' WHEN 5 THEN 'Classic' ELSE 'N/A' END AS azure_storage_type,
  CASE case_no WHEN 1 THEN placement_group_name WHEN 2 THEN placement_group_name WHEN 3 THEN 'N/A'
               WHEN 4 THEN 'Unknown' WHEN 5 THEN coalesce(nullif(placement_group_name, ''), 'Unknown')
               ELSE 'N/A' END AS azure_storage_account,
  CASE case_no WHEN 1 THEN pg_attrs['Resource Group'] WHEN 2 THEN 'Unknown' WHEN 3 THEN 'Unknown'
               WHEN 4 THEN 'Unknown' ELSE 'N/A' END AS azure_resource_group,
  created_at, updated_at, attributes, k.href,
  '"' || array_to_string(coalesce(own.tags, []) || CASE WHEN case_no = 1 THEN coalesce(grp.tags, []) ELSE [] END,
                         '","') || '"' AS tags
FROM k
LEFT JOIN tl own ON own.account_id = k.account_id AND own.resource_href = k.href
LEFT JOIN tl grp ON grp.account_id = k.account_id AND grp.resource_href = k.placement_group_href
