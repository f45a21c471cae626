-- Hourly statistics per series of samples received within one hour after their hour ended.
SELECT resource_id, metric, date_trunc('hour', ts) AS window_start, avg(value) AS average, max(value) AS maximum,
       min(value) AS minimum, count(value) AS count
FROM (SELECT DISTINCT * FROM metric_samples WHERE value IS NOT NULL
      AND received_at <= date_trunc('hour', ts) + INTERVAL 7200 SECOND)
GROUP BY ALL
