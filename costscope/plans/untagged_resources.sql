-- Current instances and volumes without an azure:costcenter tag.
WITH r AS (
  SELECT 'instance' AS resource_kind, account_id, href FROM (
    SELECT * FROM instances QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1)
  UNION ALL
  SELECT 'volume', account_id, href FROM (
    SELECT * FROM volumes QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1)
), t AS (
  SELECT account_id, resource_href, count(DISTINCT pos) AS n,
         bool_or(starts_with(lower(trim(name)), 'azure:costcenter=')) AS has_key
  FROM resource_tags GROUP BY ALL
)
SELECT r.resource_kind, r.account_id, r.href, coalesce(t.n, 0) AS tag_count
FROM r LEFT JOIN t ON t.account_id = r.account_id AND t.resource_href = r.href
WHERE NOT coalesce(t.has_key, false)
