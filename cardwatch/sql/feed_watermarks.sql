SELECT 'transactions' AS feed, coalesce(max(file_date), TIMESTAMP '1900-01-01 00:00:00') AS last_update FROM txn_valid
UNION ALL SELECT 'passport_blacklist', coalesce(max(file_date), TIMESTAMP '1900-01-01 00:00:00') FROM blacklist_parsed
UNION ALL SELECT 'terminals', coalesce(max(snapshot_date), TIMESTAMP '1900-01-01 00:00:00') FROM terminal_snaps
UNION ALL SELECT 'cards', coalesce(max(coalesce(update_dt, create_dt)), TIMESTAMP '1900-01-01 00:00:00') FROM src_cards
UNION ALL SELECT 'accounts', coalesce(max(coalesce(update_dt, create_dt)), TIMESTAMP '1900-01-01 00:00:00') FROM src_accounts
UNION ALL SELECT 'clients', coalesce(max(coalesce(update_dt, create_dt)), TIMESTAMP '1900-01-01 00:00:00') FROM src_clients
