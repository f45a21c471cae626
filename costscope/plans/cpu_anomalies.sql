-- Hours whose mean busy CPU deviates more than 3 standard deviations from the instance baseline.
WITH h AS (
  SELECT account_id, resource_id, date_trunc('hour', ts) AS hour, avg(100.0 - value) AS cpu_busy
  FROM (SELECT DISTINCT * FROM metric_samples WHERE source = 'agent' AND metric = 'cpu-0:cpu-idle' AND value IS NOT NULL)
  GROUP BY ALL
), b AS (
  SELECT *, avg(cpu_busy) OVER w AS mu, stddev_pop(cpu_busy) OVER w AS sd, count(*) OVER w AS nh
  FROM h WINDOW w AS (PARTITION BY account_id, resource_id)
)
SELECT account_id, resource_id, hour, cpu_busy, (cpu_busy - mu) / sd AS z
FROM b WHERE nh >= 24 AND sd > 0 AND abs((cpu_busy - mu) / sd) > 3
