-- Ordered tag list and rendered text per tagged resource.
WITH d AS (SELECT DISTINCT account_id, resource_href, pos, name FROM resource_tags)
SELECT account_id, resource_href, list(name ORDER BY pos) AS tags,
       '"' || string_agg(name, '","' ORDER BY pos) || '"' AS rendered
FROM d GROUP BY account_id, resource_href
