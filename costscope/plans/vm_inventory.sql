-- Every current instance of reachable accounts with IPs, disk flag, placement and tags.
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
), inst AS (
  SELECT i.*, coalesce(nullif(a.name, ''), 'Unknown') AS account_name, d.cloud_account_id, d.cloud
  FROM (SELECT * FROM instances
        QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1) i
  JOIN accounts a ON a.account_id = i.account_id AND a.reachable
  LEFT JOIN dim d ON d.account_id = i.account_id AND d.cloud_href = i.cloud_href
)
SELECT inst.account_id, account_name, cloud_account_id, cloud, name AS instance_name, resource_uid,
  coalesce(array_to_string(private_ips, ' '), '') AS private_ips,
  coalesce(array_to_string(public_ips, ' '), '') AS public_ips,
  CASE WHEN coalesce(lower(cloud) LIKE 'azurerm%', false) THEN
    CASE WHEN coalesce(length(attributes['root_volume_type_uid']) > 0, false) THEN 'True' ELSE 'False' END
  ELSE 'N/A' END AS arm_managed_disks,
  'N/A' AS number_of_attached_disks, state, os_platform,
  attributes['resource_group'] AS resource_group, attributes['availability_set'] AS availability_set, inst.href,
  '"' || array_to_string(coalesce(tl.tags, []), '","') || '"' AS tags
FROM inst LEFT JOIN tl ON tl.account_id = inst.account_id AND tl.resource_href = inst.href

