-- Capability flags and the volumes href of each cloud row.
SELECT account_id, cloud_href, display_name,
  CASE WHEN lower(display_name) LIKE 'azurerm%' THEN 'AzureRM'
       WHEN lower(display_name) LIKE 'azure%' THEN 'Azure'
       WHEN lower(display_name) LIKE 'aws%' OR lower(display_name) LIKE 'ec2%' THEN 'AWS'
       WHEN lower(display_name) LIKE 'google%' THEN 'Google' ELSE 'other' END AS cloud_family,
  coalesce(len(list_filter(links, lambda l: l.rel = 'volumes')) > 0, false) AS has_volumes,
  coalesce(len(list_filter(links, lambda l: l.rel = 'volume_snapshots')) > 0, false) AS has_snapshots,
  coalesce(len(list_filter(links, lambda l: l.rel = 'volume_types')) > 0, false) AS has_volume_types,
  list_filter(links, lambda l: l.rel = 'volumes')[1].href AS volumes_href
FROM clouds
