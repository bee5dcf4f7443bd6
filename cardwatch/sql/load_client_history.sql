SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
       effective_from, effective_to, deleted_flg
FROM clients_hist
