-- Instances that ran at all, and on every hour of the month, per account and type.
WITH u AS (
  SELECT DISTINCT account_id, href, CASE WHEN type_name IS NULL OR type_name = '' THEN 'Unknown' ELSE type_name END AS instance_type,
         day, hours FROM daily_usage WHERE kind = 'instance'
), i AS (
  SELECT account_id, instance_type, CAST(date_trunc('month', day) AS DATE) AS month, href, coalesce(max(hours), 0) AS most,
         count(*) FILTER (hours >= 24) AS whole
  FROM u GROUP BY ALL
)
SELECT account_id, instance_type, month, count(*) FILTER (most > 0) AS instances,
       count(*) FILTER (whole = day(last_day(month))) AS full_month
FROM i GROUP BY ALL
