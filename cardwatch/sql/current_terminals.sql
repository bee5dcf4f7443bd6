SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from
FROM terminals_hist WHERE effective_to = TIMESTAMP '2999-12-31 00:00:00' AND deleted_flg = 'N'
