SELECT *, coalesce(update_dt, create_dt) AS change_dt FROM src_accounts
WHERE coalesce(update_dt, create_dt) > TIMESTAMP '2025-03-15 00:00:00'
