-- State or status changes between consecutive exports of instances, volumes and snapshots.
WITH v AS (
  SELECT DISTINCT 'instance' AS kind, account_id, href, exported_at, state AS val FROM instances
  UNION ALL SELECT DISTINCT 'volume', account_id, href, exported_at, status FROM volumes
  UNION ALL SELECT DISTINCT 'snapshot', account_id, href, exported_at, state FROM snapshots
), l AS (
  SELECT *, lag(val) OVER w AS prev, row_number() OVER w AS n
  FROM v WINDOW w AS (PARTITION BY kind, account_id, href ORDER BY exported_at)
)
SELECT kind AS resource_kind, account_id, href, prev AS old_value, val AS new_value, exported_at AS changed_at
FROM l WHERE n > 1 AND prev IS DISTINCT FROM val
