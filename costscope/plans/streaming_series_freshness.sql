-- Latest sample and arrival time per series, stale before 2024-06-30.
SELECT resource_id, metric, max(ts) AS last_ts, max(received_at) AS last_received_at,
       max(ts) < TIMESTAMPTZ '2024-06-30 00:00:00+00' AS stale
FROM metric_samples GROUP BY ALL
