SELECT 'terminals' AS table_name, count(DISTINCT terminal_id) AS keys, count(*) AS versions,
       (SELECT count(DISTINCT a.terminal_id) FROM terminals_hist a JOIN terminals_hist b ON a.terminal_id = b.terminal_id
         AND a.effective_from < b.effective_from AND b.effective_from <= a.effective_to) AS overlaps,
       (SELECT count(DISTINCT terminal_id) FROM (SELECT terminal_id, effective_to, lead(effective_from) OVER (PARTITION BY terminal_id ORDER BY effective_from) AS nf FROM terminals_hist) WHERE nf IS NOT NULL AND effective_to + INTERVAL 1 SECOND <> nf) AS gaps,
       (SELECT count(*) FROM (SELECT terminal_id FROM terminals_hist GROUP BY 1 HAVING count(*) FILTER (WHERE effective_to = TIMESTAMP '2999-12-31 00:00:00') <> 1)) AS bad_open
FROM terminals_hist
UNION ALL
SELECT 'cards', count(DISTINCT card_num), count(*),
       (SELECT count(DISTINCT a.card_num) FROM cards_hist a JOIN cards_hist b ON a.card_num = b.card_num
         AND a.effective_from < b.effective_from AND b.effective_from <= a.effective_to),
       (SELECT count(DISTINCT card_num) FROM (SELECT card_num, effective_to, lead(effective_from) OVER (PARTITION BY card_num ORDER BY effective_from) AS nf FROM cards_hist) WHERE nf IS NOT NULL AND effective_to + INTERVAL 1 SECOND <> nf),
       (SELECT count(*) FROM (SELECT card_num FROM cards_hist GROUP BY 1 HAVING count(*) FILTER (WHERE effective_to = TIMESTAMP '2999-12-31 00:00:00') <> 1))
FROM cards_hist
UNION ALL
SELECT 'accounts', count(DISTINCT account), count(*),
       (SELECT count(DISTINCT a.account) FROM accounts_hist a JOIN accounts_hist b ON a.account = b.account
         AND a.effective_from < b.effective_from AND b.effective_from <= a.effective_to),
       (SELECT count(DISTINCT account) FROM (SELECT account, effective_to, lead(effective_from) OVER (PARTITION BY account ORDER BY effective_from) AS nf FROM accounts_hist) WHERE nf IS NOT NULL AND effective_to + INTERVAL 1 SECOND <> nf),
       (SELECT count(*) FROM (SELECT account FROM accounts_hist GROUP BY 1 HAVING count(*) FILTER (WHERE effective_to = TIMESTAMP '2999-12-31 00:00:00') <> 1))
FROM accounts_hist
UNION ALL
SELECT 'clients', count(DISTINCT client_id), count(*),
       (SELECT count(DISTINCT a.client_id) FROM clients_hist a JOIN clients_hist b ON a.client_id = b.client_id
         AND a.effective_from < b.effective_from AND b.effective_from <= a.effective_to),
       (SELECT count(DISTINCT client_id) FROM (SELECT client_id, effective_to, lead(effective_from) OVER (PARTITION BY client_id ORDER BY effective_from) AS nf FROM clients_hist) WHERE nf IS NOT NULL AND effective_to + INTERVAL 1 SECOND <> nf),
       (SELECT count(*) FROM (SELECT client_id FROM clients_hist GROUP BY 1 HAVING count(*) FILTER (WHERE effective_to = TIMESTAMP '2999-12-31 00:00:00') <> 1))
FROM clients_hist
