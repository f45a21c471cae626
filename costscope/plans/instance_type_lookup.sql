-- Instance type name and memory bytes per current instance.
WITH cur AS (
  SELECT * FROM instances
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
), t AS (
  SELECT DISTINCT ON (account_id, href) account_id, href, name, trim(memory) AS m
  FROM cloud_catalog WHERE kind = 'instance_type'
)
SELECT i.account_id, i.href, coalesce(nullif(t.name, ''), 'Unknown') AS instance_type,
  CASE WHEN regexp_full_match(t.m, '[0-9]+(\.[0-9]+)?\s*(|[Kk][Bb]|[Mm][Bb]|[Gg][Bb]|[Tt][Bb])') THEN
    CAST(regexp_extract(t.m, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) *
    CASE upper(trim(regexp_extract(t.m, '([A-Za-z]*)$', 1)))
      WHEN '' THEN 1048576.0 WHEN 'MB' THEN 1048576.0 WHEN 'KB' THEN 1024.0
      WHEN 'GB' THEN 1073741824.0 WHEN 'TB' THEN 1099511627776.0 END
  END AS memory_bytes
FROM cur i LEFT JOIN t ON i.account_id = t.account_id AND i.instance_type_href = t.href
