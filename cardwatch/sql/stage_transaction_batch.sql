SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, file_date FROM txn_valid
WHERE file_date = TIMESTAMP '2025-03-12 00:00:00'
