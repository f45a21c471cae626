-- Since when each unattached volume has been unattached without a break.
WITH cur AS (
  SELECT * FROM volumes
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
), cand AS (
  SELECT * FROM cur
  WHERE lower(status) = 'available'
    AND coalesce(NOT contains(lower(resource_uid), 'system@microsoft.compute/images/'), true)
    AND coalesce(NOT contains(lower(resource_uid), '@images'), true)
), versions AS (
  SELECT c.account_id, c.href, v.exported_at, coalesce(lower(v.status) = 'available', false) AS idle
  FROM cand c JOIN (
    SELECT account_id, href, exported_at, status FROM volumes
    UNION ALL
    SELECT account_id, href, exported_at, status FROM volume_status_log l
    WHERE NOT EXISTS (SELECT 1 FROM volumes v WHERE v.account_id = l.account_id AND v.href = l.href
                      AND v.exported_at = l.exported_at)
  ) v ON v.account_id = c.account_id AND v.href = c.href AND v.exported_at <= c.exported_at
), breaks AS (
  SELECT account_id, href, max(exported_at) FILTER (WHERE NOT idle) AS broken FROM versions GROUP BY ALL
)
SELECT c.account_id, c.cloud_href, c.href, c.size, min(v.exported_at) AS idle_since,
  CAST(date_diff('day', CAST(min(v.exported_at) AS DATE), DATE '2024-07-01') AS INT) AS idle_days,
  b.broken IS NOT NULL AS change_seen
FROM cand c JOIN breaks b USING (account_id, href)
JOIN versions v ON v.account_id = c.account_id AND v.href = c.href AND (b.broken IS NULL OR v.exported_at > b.broken)
GROUP BY c.account_id, c.cloud_href, c.href, c.size, b.broken
