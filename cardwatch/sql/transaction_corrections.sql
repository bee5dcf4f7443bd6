SELECT trans_id, min(file_date) AS first_file_date, max(file_date) AS last_file_date,
       count(DISTINCT file_date) AS file_dates,
       count(DISTINCT (trans_date, card_num, oper_type, amt, oper_result, terminal)) AS versions,
       count(DISTINCT (trans_date, card_num, oper_type, amt, oper_result, terminal)) > 1 AS changed
FROM txn_valid GROUP BY trans_id HAVING count(DISTINCT file_date) >= 2
