-- Well-formed samples without repeats, with their UTC date.
SELECT DISTINCT resource_id, source, namespace, metric, ts, value, account_id, region, received_at,
       CAST(ts AS DATE) AS sample_date
FROM metric_samples
WHERE coalesce(trim(resource_id) <> '', false) AND coalesce(trim(metric) <> '', false)
  AND NOT (source = 'agent' AND account_id IS NULL)
  AND NOT (source = 'cloudwatch' AND region IS NULL)
  AND NOT coalesce(isnan(value) OR isinf(value), false)
