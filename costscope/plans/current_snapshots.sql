-- Latest version of each snapshots row per (account_id, href).
SELECT * FROM snapshots
QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
