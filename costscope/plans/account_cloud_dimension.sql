-- One row per cloud of a reachable account with names and cloud account id.
WITH major AS (
  SELECT account_id, bool_or(lower(display_name) LIKE 'aws%' OR lower(display_name) LIKE 'azure%'
                             OR lower(display_name) LIKE 'google%') AS has_major
  FROM clouds GROUP BY account_id
)
SELECT c.account_id, c.cloud_href, coalesce(nullif(a.name, ''), 'Unknown') AS account_name,
       c.display_name AS cloud, CASE WHEN m.has_major THEN c.tenant_uid END AS cloud_account_id
FROM clouds c JOIN accounts a ON a.account_id = c.account_id AND a.reachable
JOIN major m ON m.account_id = c.account_id
