SELECT DISTINCT e.trans_date AS event_dt, e.passport_num AS passport, e.fio, e.phone, '1' AS event_type,
       TIMESTAMP '2025-04-01 00:00:00' AS report_dt
FROM enriched e
WHERE e.trans_date > e.passport_valid_to
   OR e.passport_num IN (SELECT passport_num FROM passport_blacklist)
