-- Sessions of continuous connection per WorkSpace (gaps over one hour split sessions).
WITH d AS (
  SELECT DISTINCT region, resource_id, ts FROM metric_samples
  WHERE source = 'cloudwatch' AND metric = 'UserConnected' AND value > 0
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts - lag(ts) OVER w) > 3600 THEN 1 ELSE 0 END AS new
  FROM d WINDOW w AS (PARTITION BY region, resource_id ORDER BY ts)
), n AS (
  SELECT *, sum(new) OVER (PARTITION BY region, resource_id ORDER BY ts) AS sess FROM g
)
SELECT region, resource_id AS workspace_id, min(ts) AS session_start, max(ts) + INTERVAL 3600 SECOND AS session_end,
       count(*) AS samples
FROM n GROUP BY region, resource_id, sess
