-- Instance-type memory text parsed into bytes.
WITH t AS (
  SELECT account_id, href, memory, trim(memory) AS m FROM cloud_catalog WHERE kind = 'instance_type'
)
SELECT account_id, href, memory,
  CASE WHEN regexp_full_match(m, '[0-9]+(\.[0-9]+)?\s*(|[Kk][Bb]|[Mm][Bb]|[Gg][Bb]|[Tt][Bb])') THEN
    CAST(regexp_extract(m, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) *
    CASE upper(trim(regexp_extract(m, '([A-Za-z]*)$', 1)))
      WHEN '' THEN 1048576.0 WHEN 'MB' THEN 1048576.0 WHEN 'KB' THEN 1024.0
      WHEN 'GB' THEN 1073741824.0 WHEN 'TB' THEN 1099511627776.0 END
  END AS memory_bytes
FROM t
