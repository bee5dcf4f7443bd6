SELECT h.client_id, any_value(k.last_name || ' ' || k.first_name || ' ' || coalesce(k.patronymic, '')) AS fio,
       any_value(k.passport_num) AS passport_num, any_value(k.phone) AS phone,
       count(DISTINCT trans_id) FILTER (rule = 1) AS bad_passport, count(DISTINCT trans_id) FILTER (rule = 2) AS expired_account,
       count(DISTINCT trans_id) FILTER (rule = 3) AS city_hop, count(DISTINCT trans_id) FILTER (rule = 4) AS reject_run,
       count(DISTINCT trans_id) AS transactions,
       CAST((SELECT coalesce(sum(amt), 0) FROM transactions t WHERE oper_result = 'SUCCESS'
             AND list_contains(list(DISTINCT h.trans_id), t.trans_id)) AS DECIMAL(28, 2)) AS amount,
       min(trans_date) AS first_event, max(trans_date) AS last_event
FROM hits h JOIN clients_hist k ON k.client_id = h.client_id AND k.effective_to = TIMESTAMP '2999-12-31 00:00:00'
GROUP BY h.client_id
