-- The cheapest number of reserved instances per type, by trying every number up to the highest demand.
WITH u AS (
  SELECT DISTINCT account_id, cloud_href, type_name, href, day, hours FROM daily_usage
  WHERE kind = 'instance' AND type_name IS NOT NULL AND day >= DATE '2024-04-01' AND day < DATE '2024-07-01'
), d AS (SELECT account_id, cloud_href, type_name, day, sum(hours) AS h FROM u GROUP BY ALL HAVING sum(hours) > 0),
n AS (
  SELECT account_id, cloud_href, type_name, unnest(range(0, CAST(ceil(max(h) / 24) AS BIGINT) + 1)) AS n
  FROM d GROUP BY account_id, cloud_href, type_name
), f AS (
  SELECT account_id, cloud_href, type_name, n, n * 24 * 0.6 * 91 + sum(greatest(h - 24 * n, 0)) AS paid
  FROM n JOIN d USING (account_id, cloud_href, type_name) GROUP BY account_id, cloud_href, type_name, n
), b AS (
  SELECT account_id, cloud_href, type_name, CAST(arg_min(n, (round(paid, 6), n)) AS BIGINT) AS reserved, max(paid) FILTER (n = 0) AS alone,
         arg_min(paid, (round(paid, 6), n)) AS planned
  FROM f GROUP BY ALL
), p AS (
  SELECT cloud_href, name, arg_max(price, valid_from) AS price FROM price_list
  WHERE kind = 'instance_type' AND valid_from <= TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY ALL
)
SELECT account_id, b.cloud_href, type_name, reserved, alone * price AS on_demand_cost, planned * price AS planned_cost
FROM b LEFT JOIN p ON p.cloud_href = b.cloud_href AND p.name = type_name
