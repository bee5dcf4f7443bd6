SELECT r.file_name, r.reason, count(*) AS rejected_lines, any_value(f.n) AS file_lines
FROM (SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, file_name,
       CASE WHEN file_date IS NULL THEN 'bad_file_name' WHEN parsed_date IS NULL THEN 'bad_date' ELSE 'bad_amount' END AS reason
FROM txn_typed WHERE file_date IS NULL OR parsed_date IS NULL OR parsed_amt IS NULL) r
JOIN (SELECT file_name, count(*) AS n FROM txn_feed GROUP BY file_name) f ON r.file_name = f.file_name
GROUP BY r.file_name, r.reason
