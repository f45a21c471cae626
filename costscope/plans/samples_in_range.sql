-- Raw CPUUtilization samples in [2024-06-17, 2024-07-01).
SELECT resource_id, source, namespace, metric, ts, value, account_id, region, received_at
FROM metric_samples
WHERE metric = 'CPUUtilization'
  AND ts >= TIMESTAMPTZ '2024-06-17 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
