-- Cost of idle instances, unattached volumes and old snapshots per account and month.
WITH u AS (SELECT DISTINCT * FROM daily_usage),
p AS (SELECT *, lead(valid_from) OVER (PARTITION BY cloud_href, kind, name ORDER BY valid_from) AS until FROM price_list),
c AS (
  SELECT u.*, CAST(date_trunc('month', day) AS DATE) AS month, coalesce(t.price, g.price)
    * CASE u.kind WHEN 'instance' THEN hours ELSE size / day(last_day(day)) END AS cost
  FROM u
  LEFT JOIN p t ON t.cloud_href = u.cloud_href AND t.kind = u.kind || '_type' AND t.name = u.type_name
    AND t.valid_from <= u.day::TIMESTAMPTZ AND (t.until IS NULL OR t.until > u.day::TIMESTAMPTZ)
  LEFT JOIN p g ON g.cloud_href = u.cloud_href AND g.name = '*' AND g.valid_from <= u.day::TIMESTAMPTZ
    AND (g.until IS NULL OR g.until > u.day::TIMESTAMPTZ)
    AND (g.kind = 'snapshot' AND u.kind = 'snapshot' OR g.kind = 'volume_type' AND u.kind = 'volume')
), m AS (
  SELECT *, max(cpu_max) OVER (PARTITION BY account_id, href, kind, month) AS peak FROM c
), t AS (
  SELECT account_id, month,
    coalesce(sum(cost) FILTER (kind = 'instance' AND peak < 10), 0) AS idle_instance_cost,
    coalesce(sum(cost) FILTER (kind = 'volume' AND lower(status) = 'available'), 0) AS unattached_volume_cost,
    coalesce(sum(cost) FILTER (kind = 'snapshot' AND created_at < (month - INTERVAL 17 MONTH)::TIMESTAMPTZ), 0) AS old_snapshot_cost
  FROM m GROUP BY ALL
), s AS (SELECT *, idle_instance_cost + unattached_volume_cost + old_snapshot_cost AS total_cost FROM t)
SELECT s.*, b.total_cost AS previous_cost
FROM s LEFT JOIN s b ON b.account_id = s.account_id AND b.month = s.month - INTERVAL 1 MONTH
