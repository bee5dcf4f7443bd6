SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
       effective_from,
       coalesce(lead(effective_from) OVER (PARTITION BY client_id ORDER BY effective_from) - INTERVAL 1 SECOND,
                TIMESTAMP '2999-12-31 00:00:00') AS effective_to, 'N' AS deleted_flg
FROM clients_hist WHERE effective_from < TIMESTAMP '2025-04-01 00:00:00'
