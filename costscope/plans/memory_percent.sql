-- Peak and mean used memory as percent of capacity, per current instance with memory data.
WITH cur AS (
  SELECT * FROM instances
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
), t AS (
  SELECT DISTINCT ON (account_id, href) * FROM cloud_catalog WHERE kind = 'instance_type'
), cap AS (
  SELECT i.account_id, i.href, CASE WHEN regexp_full_match(trim(t.memory), '[0-9]+(\.[0-9]+)?\s*(|[Kk][Bb]|[Mm][Bb]|[Gg][Bb]|[Tt][Bb])') THEN
    CAST(regexp_extract(trim(t.memory), '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) *
    CASE upper(trim(regexp_extract(trim(t.memory), '([A-Za-z]*)$', 1)))
      WHEN '' THEN 1048576.0 WHEN 'MB' THEN 1048576.0 WHEN 'KB' THEN 1024.0
      WHEN 'GB' THEN 1073741824.0 WHEN 'TB' THEN 1099511627776.0 END END AS bytes
  FROM cur i LEFT JOIN t ON i.account_id = t.account_id AND i.instance_type_href = t.href
), m AS (
  SELECT account_id, resource_id, max(value) AS mx, avg(value) AS av, count(value) AS n FROM (
    SELECT DISTINCT * FROM metric_samples
    WHERE source = 'agent' AND metric = 'memory:memory-used' AND value IS NOT NULL
      AND ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00')
  GROUP BY account_id, resource_id
)
SELECT cap.account_id, cap.href, m.mx / nullif(cap.bytes, 0) * 100.0 AS memory_max,
       m.av / nullif(cap.bytes, 0) * 100.0 AS memory_avg, m.n AS points
FROM cap JOIN m ON m.account_id = cap.account_id AND m.resource_id = cap.href
