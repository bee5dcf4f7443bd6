SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, file_name,
       count(*) AS copies
FROM txn_feed GROUP BY ALL HAVING count(*) > 1
