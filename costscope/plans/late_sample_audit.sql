-- Samples received after their UTC hour closed plus one hour of allowed lateness.
SELECT DISTINCT resource_id, metric, ts, received_at, CAST(floor(epoch(received_at) - epoch(ts)) AS BIGINT) AS delay_seconds,
       source
FROM metric_samples
WHERE received_at > date_trunc('hour', ts) + INTERVAL 7200 SECOND
