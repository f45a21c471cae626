-- Owned snapshots per account, cloud and age band on 2024-07-01.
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
), scoped AS (
  SELECT s.*, d.account_name, d.cloud_account_id, d.cloud
  FROM cur s JOIN dim d ON d.account_id = s.account_id AND d.cloud_href = s.cloud_href
    AND len(list_filter(d.links, lambda l: l.rel = 'volumes')) > 0
    AND len(list_filter(d.links, lambda l: l.rel = 'volume_snapshots')) > 0
  WHERE NOT (coalesce(lower(d.cloud) LIKE 'aws%', false) AND d.tenant_uid IS NOT NULL)
     OR coalesce(s.aws_owner_id = d.tenant_uid, false)
)
SELECT account_id, cloud_href, cloud,
  CASE WHEN created_at IS NULL THEN 'unknown'
       WHEN created_at <= TIMESTAMPTZ '2021-07-02 00:00:00+00' THEN 'older'
       WHEN created_at <= TIMESTAMPTZ '2023-07-02 00:00:00+00' THEN '1-3 years'
       WHEN created_at <= TIMESTAMPTZ '2024-04-02 00:00:00+00' THEN '90-365 days'
       ELSE 'under 90 days' END AS age_band,
  count(*) AS snapshots, CAST(sum(size) AS BIGINT) AS gigabytes
FROM scoped GROUP BY ALL
