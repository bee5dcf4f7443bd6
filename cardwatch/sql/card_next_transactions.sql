SELECT trans_id, card_num, trans_date,
       CASE WHEN card_num IS NOT NULL THEN lead(trans_id, 1) OVER w END AS next1_id,
       CASE WHEN card_num IS NOT NULL THEN lead(oper_result, 1) OVER w END AS next1_result,
       CASE WHEN card_num IS NOT NULL THEN lead(trans_date, 1) OVER w END AS next1_date,
       CASE WHEN card_num IS NOT NULL THEN lead(trans_id, 2) OVER w END AS next2_id,
       CASE WHEN card_num IS NOT NULL THEN lead(oper_result, 2) OVER w END AS next2_result,
       CASE WHEN card_num IS NOT NULL THEN lead(trans_date, 2) OVER w END AS next2_date,
       CASE WHEN card_num IS NOT NULL THEN lead(trans_id, 3) OVER w END AS next3_id,
       CASE WHEN card_num IS NOT NULL THEN lead(oper_result, 3) OVER w END AS next3_result,
       CASE WHEN card_num IS NOT NULL THEN lead(trans_date, 3) OVER w END AS next3_date
FROM transactions WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
