SELECT e.trans_date AS event_dt, e.passport_num AS passport, e.fio, e.phone, '4' AS event_type,
       TIMESTAMP '2025-04-01 00:00:00' AS report_dt
FROM enriched e
WHERE e.trans_id IN (
    SELECT trans_id FROM (
        SELECT trans_id, oper_result, trans_date, amt,
               lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2, lag(oper_result, 3) OVER w AS r3,
               lag(trans_date, 3) OVER w AS d3, lag(amt, 1) OVER w AS a1, lag(amt, 2) OVER w AS a2,
               lag(amt, 3) OVER w AS a3
        FROM transactions WHERE card_num IS NOT NULL
        WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id))
    WHERE oper_result = 'SUCCESS' AND r1 = 'REJECT' AND r2 = 'REJECT' AND r3 = 'REJECT'
      AND epoch(trans_date) - epoch(d3) < 1200 AND a3 > a2 AND a2 > a1 AND a1 > amt)
