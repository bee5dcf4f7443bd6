SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from
FROM terminals_hist
WHERE deleted_flg = 'N' AND TIMESTAMP '2025-03-15 12:00:00' BETWEEN effective_from AND effective_to
