SELECT account, CAST(date_trunc('day', trans_date) AS TIMESTAMP) AS day,
       CAST(coalesce(sum(amt) FILTER (oper_result = 'SUCCESS' AND oper_type = 'PAYMENT'), 0) AS DECIMAL(28, 2)) AS payments,
       CAST(coalesce(sum(amt) FILTER (oper_result = 'SUCCESS' AND oper_type = 'WITHDRAW'), 0) AS DECIMAL(28, 2)) AS withdrawals,
       CAST(coalesce(sum(amt) FILTER (oper_result = 'SUCCESS' AND oper_type = 'DEPOSIT'), 0) AS DECIMAL(28, 2)) AS deposits,
       count(*) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS rejected
FROM transactions t LEFT JOIN cards_hist c
  ON trim(c.card_num) = t.card_num AND t.trans_date BETWEEN c.effective_from AND c.effective_to
GROUP BY 1, 2
