SELECT feed, file_date,
       file_date > CASE feed WHEN 'transactions' THEN TIMESTAMP '2025-03-10 00:00:00'
                             WHEN 'terminals' THEN TIMESTAMP '2025-03-20 00:00:00'
                             ELSE TIMESTAMP '1900-01-01 00:00:00' END AS admitted
FROM (SELECT DISTINCT 'transactions' AS feed, file_date FROM txn_checked WHERE file_date IS NOT NULL
      UNION SELECT DISTINCT 'terminals', snapshot_date FROM terminal_rows
      UNION SELECT DISTINCT 'passport_blacklist', try_strptime(substr(file_name, 20, 8), '%d%m%Y') FROM blacklist_feed
            WHERE regexp_full_match(file_name, 'passport_blacklist_[0-9]{8}\.xlsx')
              AND try_strptime(substr(file_name, 20, 8), '%d%m%Y') IS NOT NULL)
