-- Attached disks other than the cloud's boot device, per current instance.
WITH cur AS (
  SELECT * FROM instances
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
), c AS (
  SELECT DISTINCT ON (account_id, cloud_href) account_id, cloud_href,
    CASE WHEN lower(display_name) LIKE 'azurerm%' THEN 'osdisk'
         WHEN lower(display_name) LIKE 'google%' THEN 'persistent-disk-0'
         WHEN lower(display_name) LIKE 'aws%' OR lower(display_name) LIKE 'ec2%' THEN '/dev/sda1' END AS boot
  FROM clouds
), a AS (SELECT DISTINCT * FROM volume_attachments)
SELECT i.account_id, i.href,
  count(a.href) FILTER (WHERE NOT coalesce(lower(a.device_id) = c.boot, false)) AS data_disks
FROM cur i
LEFT JOIN c ON i.account_id = c.account_id AND i.cloud_href = c.cloud_href
LEFT JOIN a ON a.account_id = i.account_id AND a.instance_href = i.href
GROUP BY i.account_id, i.href
