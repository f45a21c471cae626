-- Latest version of each volumes row per (account_id, href).
SELECT * FROM volumes
QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
