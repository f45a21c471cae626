-- Latest version of each instances row per (account_id, href).
SELECT * FROM instances
QUALIFY row_number() OVER (PARTITION BY account_id, href ORDER BY exported_at DESC) = 1
