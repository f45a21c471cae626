-- Per account and cloud: count and GB of unattached volumes and of old snapshots.
WITH dim AS (
  SELECT c.account_id, c.cloud_href, coalesce(nullif(a.name, ''), 'Unknown') AS account_name,
         c.display_name AS cloud, CASE WHEN m.has_major THEN c.tenant_uid END AS cloud_account_id,
         c.tenant_uid, c.links
  FROM clouds c JOIN accounts a ON a.account_id = c.account_id AND a.reachable
  JOIN (SELECT account_id, bool_or(lower(display_name) LIKE 'aws%' OR lower(display_name) LIKE 'azure%'
                                   OR lower(display_name) LIKE 'google%') AS has_major
        FROM clouds GROUP BY account_id) m ON m.account_id = c.account_id
), cur AS (
  SELECT * FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
), vols AS (
  SELECT DISTINCT account_id, cloud_href, lower(href) AS h FROM (
    SELECT * FROM volumes
    QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1)
), scoped AS (
  SELECT s.*, d.account_name, d.cloud_account_id, d.cloud
  FROM cur s JOIN dim d ON d.account_id = s.account_id AND d.cloud_href = s.cloud_href
    AND len(list_filter(d.links, lambda l: l.rel = 'volumes')) > 0
    AND len(list_filter(d.links, lambda l: l.rel = 'volume_snapshots')) > 0
  WHERE NOT (coalesce(lower(d.cloud) LIKE 'aws%', false) AND d.tenant_uid IS NOT NULL)
     OR coalesce(s.aws_owner_id = d.tenant_uid, false)
), old AS (
  SELECT s.*, CASE WHEN v.h IS NOT NULL THEN s.parent_volume_href ELSE 'Not Available' END AS parent_volume
  FROM scoped s LEFT JOIN vols v ON v.account_id = s.account_id AND v.cloud_href = s.cloud_href
    AND v.h = lower(s.parent_volume_href)
  WHERE s.created_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
),
vcur AS (
  SELECT * FROM volumes
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
), un AS (
  SELECT v.account_id, v.cloud_href, d.cloud, count(*) AS n, sum(v.size) AS gb
  FROM vcur v JOIN dim d ON d.account_id = v.account_id AND d.cloud_href = v.cloud_href
    AND len(list_filter(d.links, lambda l: l.rel = 'volumes')) > 0
  WHERE lower(v.status) = 'available'
    AND coalesce(NOT contains(lower(v.resource_uid), 'system@microsoft.compute/images/'), true)
    AND coalesce(NOT contains(lower(v.resource_uid), '@images'), true)
  GROUP BY ALL
), os AS (
  SELECT account_id, cloud_href, cloud, count(*) AS n, sum(size) AS gb FROM old GROUP BY ALL
)
SELECT coalesce(un.account_id, os.account_id) AS account_id, coalesce(un.cloud_href, os.cloud_href) AS cloud_href,
  coalesce(un.cloud, os.cloud) AS cloud, coalesce(un.n, 0) AS unattached_count,
  CAST(coalesce(un.gb, 0) AS BIGINT) AS unattached_gb, coalesce(os.n, 0) AS old_snapshot_count,
  CAST(coalesce(os.gb, 0) AS BIGINT) AS old_snapshot_gb
FROM un FULL JOIN os ON un.account_id = os.account_id AND un.cloud_href = os.cloud_href
