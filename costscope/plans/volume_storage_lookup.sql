-- Volume type name and placement-group attributes per current volume.
WITH cur AS (
  SELECT * FROM volumes
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
), vt AS (
  SELECT DISTINCT ON (account_id, href) account_id, href, name FROM cloud_catalog WHERE kind = 'volume_type'
), pg AS (
  SELECT DISTINCT ON (account_id, href) account_id, href, attributes FROM cloud_catalog WHERE kind = 'placement_group'
)
SELECT v.account_id, v.href, vt.name AS volume_type_name, pg.href IS NOT NULL AS group_found,
       pg.attributes['account_type'] AS group_account_type, pg.attributes['Resource Group'] AS group_resource_group
FROM cur v
LEFT JOIN vt ON v.account_id = vt.account_id AND v.volume_type_link = vt.href
LEFT JOIN pg ON v.account_id = pg.account_id AND v.placement_group_href = pg.href
