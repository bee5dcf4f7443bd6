SELECT e.trans_date AS event_dt, e.passport_num AS passport, e.fio, e.phone, '3' AS event_type,
       TIMESTAMP '2025-04-01 00:00:00' AS report_dt
FROM enriched e
WHERE e.trans_id IN (
    SELECT a.trans_id FROM tx_city a
    WHERE a.terminal_city IS NOT NULL AND EXISTS (
        SELECT 1 FROM tx_city b
        WHERE b.card_num = a.card_num AND b.terminal_city IS NOT NULL AND b.terminal_city <> a.terminal_city
          AND abs(epoch(b.trans_date) - epoch(a.trans_date)) < 3600))
