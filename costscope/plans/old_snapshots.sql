-- Owned snapshots created before 2023-01-01 with parent-volume label and tags.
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
)
SELECT o.account_id, account_name, cloud_account_id, cloud, o.name AS snapshot_name, description, resource_uid,
  size, created_at AS started_at, updated_at, attributes, state, parent_volume, o.href,
  '"' || array_to_string(coalesce(tl.tags, []), '","') || '"' AS tags
FROM old o LEFT JOIN tl ON tl.account_id = o.account_id AND tl.resource_href = o.href
