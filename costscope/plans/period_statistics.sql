-- Statistics per series and 14-day period from 2024-06-01.
WITH d AS (
  SELECT DISTINCT * FROM metric_samples
  WHERE value IS NOT NULL
    AND ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT resource_id, metric,
  TIMESTAMPTZ '2024-06-01 00:00:00+00' + to_seconds(
    floor(epoch(ts - TIMESTAMPTZ '2024-06-01 00:00:00+00') / 1209600) * 1209600) AS period_start,
  avg(value) AS average, sum(value) AS sum, max(value) AS maximum, min(value) AS minimum,
  count(value) AS sample_count
FROM d GROUP BY ALL
