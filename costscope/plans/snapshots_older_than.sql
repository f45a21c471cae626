-- Current snapshots created strictly before the cutoff.
WITH cur AS (
  SELECT * FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
)
SELECT account_id, cloud_href, href, created_at FROM cur
WHERE created_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
