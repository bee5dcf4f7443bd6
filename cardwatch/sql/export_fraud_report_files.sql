SELECT strftime(event_dt, '%Y-%m-%d %H:%M:%S') AS event_dt, passport, fio, phone, event_type,
       strftime(report_dt, '%Y-%m-%d %H:%M:%S') AS report_dt
FROM (
SELECT DISTINCT e.trans_date AS event_dt, e.passport_num AS passport, e.fio, e.phone, '1' AS event_type,
       TIMESTAMP '2025-04-01 00:00:00' AS report_dt
FROM enriched e
WHERE e.trans_date > e.passport_valid_to OR e.passport_num IN (SELECT passport_num FROM passport_blacklist)
UNION ALL
SELECT e.trans_date, e.passport_num, e.fio, e.phone, '2', TIMESTAMP '2025-04-01 00:00:00'
FROM enriched e WHERE e.trans_date > e.valid_to
UNION ALL
SELECT e.trans_date, e.passport_num, e.fio, e.phone, '3', TIMESTAMP '2025-04-01 00:00:00'
FROM enriched e
WHERE e.trans_id IN (
    SELECT a.trans_id FROM tx_city a
    WHERE a.terminal_city IS NOT NULL AND EXISTS (
        SELECT 1 FROM tx_city b
        WHERE b.card_num = a.card_num AND b.terminal_city IS NOT NULL AND b.terminal_city <> a.terminal_city
          AND abs(epoch(b.trans_date) - epoch(a.trans_date)) < 3600))
UNION ALL
SELECT e.trans_date, e.passport_num, e.fio, e.phone, '4', TIMESTAMP '2025-04-01 00:00:00'
FROM enriched e
WHERE e.trans_id IN (
    SELECT trans_id FROM (
        SELECT trans_id, oper_result, trans_date,
               lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2, lag(oper_result, 3) OVER w AS r3,
               lag(trans_date, 3) OVER w AS d3
        FROM transactions WHERE card_num IS NOT NULL
        WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id))
    WHERE oper_result = 'SUCCESS' AND r1 = 'REJECT' AND r2 = 'REJECT' AND r3 = 'REJECT'
      AND epoch(trans_date) - epoch(d3) < 1200))
