SELECT a.trans_id, a.card_num, a.trans_date, count(*) AS tx_in_hour
FROM transactions a JOIN transactions b
  ON b.card_num = a.card_num AND b.trans_date BETWEEN a.trans_date - INTERVAL 3599 SECOND AND a.trans_date
GROUP BY ALL HAVING count(*) > 3
