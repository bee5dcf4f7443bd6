SELECT client_id, coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ' ' || coalesce(patronymic, '') AS fio,
       date_of_birth, passport_num, passport_valid_to, phone, effective_from
FROM clients_hist WHERE effective_to = TIMESTAMP '2999-12-31 00:00:00'
