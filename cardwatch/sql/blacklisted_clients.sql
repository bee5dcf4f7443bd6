SELECT k.client_id,
       coalesce(k.last_name, '') || ' ' || coalesce(k.first_name, '') || ' ' || coalesce(k.patronymic, '') AS fio,
       k.passport_num, b.entry_dt, b.create_dt
FROM clients_hist k JOIN passport_blacklist b ON b.passport_num = k.passport_num
WHERE k.effective_to = TIMESTAMP '2999-12-31 00:00:00'
