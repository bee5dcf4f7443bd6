SELECT terminal, count(DISTINCT t.card_num) AS cards,
       count(DISTINCT t.card_num) FILTER (t.trans_date < f.starts) AS exposed_cards, exposed_cards / cards AS share
FROM transactions t
LEFT JOIN (SELECT card_num, min(trans_date) AS starts
           FROM (FROM city_hops UNION ALL FROM reject_runs) GROUP BY card_num) f ON f.card_num = t.card_num
WHERE t.card_num IS NOT NULL AND terminal IS NOT NULL
GROUP BY terminal
