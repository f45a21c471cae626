-- Monthly costs at the prices in force on each day, with subtotals.
WITH u AS (SELECT DISTINCT account_id, cloud_href, href, kind, type_name, day, hours, size FROM daily_usage),
p AS (SELECT *, lead(valid_from) OVER (PARTITION BY cloud_href, kind, name ORDER BY valid_from) AS until FROM price_list),
c AS (
  SELECT u.*, CAST(date_trunc('month', day) AS DATE) AS month,
         CASE u.kind WHEN 'instance' THEN t.price WHEN 'volume' THEN coalesce(t.price, g.price) ELSE g.price END AS price
  FROM u
  LEFT JOIN p t ON t.cloud_href = u.cloud_href AND t.kind = u.kind || '_type' AND t.name = u.type_name
    AND t.valid_from <= u.day::TIMESTAMPTZ AND (t.until IS NULL OR t.until > u.day::TIMESTAMPTZ)
  LEFT JOIN p g ON g.cloud_href = u.cloud_href AND g.name = '*' AND g.kind = CASE u.kind WHEN 'volume' THEN 'volume_type' ELSE u.kind END
    AND g.valid_from <= u.day::TIMESTAMPTZ AND (g.until IS NULL OR g.until > u.day::TIMESTAMPTZ)
)
SELECT CAST(grouping(account_id) + grouping(cloud_href) + grouping(kind) AS INT) AS level, month, account_id, cloud_href, kind,
       sum(coalesce(price * CASE kind WHEN 'instance' THEN hours ELSE size / day(last_day(day)) END, 0)) AS cost,
       count(*) FILTER (price IS NULL) AS unpriced_rows
FROM c GROUP BY GROUPING SETS ((month, account_id, cloud_href, kind), (month, account_id, cloud_href), (month, account_id), (month))
