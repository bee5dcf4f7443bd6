SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, file_name,
       CASE WHEN file_date IS NULL THEN 'bad_file_name' WHEN parsed_date IS NULL THEN 'bad_date' ELSE 'bad_amount' END AS reason
FROM txn_typed WHERE file_date IS NULL OR parsed_date IS NULL OR parsed_amt IS NULL
