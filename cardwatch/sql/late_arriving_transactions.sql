SELECT DISTINCT trans_id, trans_date, file_date, CAST(date_diff('day', CAST(trans_date AS DATE), CAST(file_date AS DATE)) AS INTEGER) AS days_late
FROM txn_valid WHERE file_date > CAST(CAST(trans_date AS DATE) AS TIMESTAMP)
