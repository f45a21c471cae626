-- Parent volume label per current snapshot.
WITH s AS (
  SELECT * FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
), v AS (
  SELECT DISTINCT account_id, cloud_href, lower(href) AS h FROM (
    SELECT * FROM volumes
    QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1)
)
SELECT s.account_id, s.href,
  CASE WHEN v.h IS NOT NULL THEN s.parent_volume_href ELSE 'Not Available' END AS parent_volume,
  v.h IS NOT NULL AS parent_exists
FROM s LEFT JOIN v ON s.account_id = v.account_id AND s.cloud_href = v.cloud_href
  AND lower(s.parent_volume_href) = v.h
