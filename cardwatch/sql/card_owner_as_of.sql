SELECT trim(c.card_num) AS card_num, a.account, a.valid_to, k.client_id,
       coalesce(k.last_name, '') || ' ' || coalesce(k.first_name, '') || ' ' || coalesce(k.patronymic, '') AS fio,
       k.passport_num, k.phone
FROM cards_hist c
JOIN accounts_hist a ON a.account = c.account
JOIN clients_hist k ON k.client_id = a.client
WHERE TIMESTAMP '2025-03-20 12:00:00' BETWEEN c.effective_from AND c.effective_to
  AND TIMESTAMP '2025-03-20 12:00:00' BETWEEN a.effective_from AND a.effective_to
  AND TIMESTAMP '2025-03-20 12:00:00' BETWEEN k.effective_from AND k.effective_to
