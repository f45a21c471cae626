-- Current volumes that are available and are not image disks.
WITH cur AS (
  SELECT * FROM volumes
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
)
SELECT account_id, cloud_href, href, status, resource_uid, size
FROM cur
WHERE lower(status) = 'available'
  AND coalesce(NOT contains(lower(resource_uid), 'system@microsoft.compute/images/'), true)
  AND coalesce(NOT contains(lower(resource_uid), '@images'), true)
