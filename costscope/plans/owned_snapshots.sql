-- Current snapshots the account owns (AWS clouds with a tenant keep only that owner).
WITH cur AS (
  SELECT * FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
), c AS (
  SELECT DISTINCT ON (account_id, cloud_href) account_id, cloud_href, display_name, tenant_uid FROM clouds
)
SELECT s.account_id, s.cloud_href, s.href, s.aws_owner_id
FROM cur s LEFT JOIN c ON s.account_id = c.account_id AND s.cloud_href = c.cloud_href
WHERE NOT (coalesce(lower(c.display_name) LIKE 'aws%', false) AND c.tenant_uid IS NOT NULL)
   OR coalesce(s.aws_owner_id = c.tenant_uid, false)
