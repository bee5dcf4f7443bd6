SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, file_date FROM txn_valid
