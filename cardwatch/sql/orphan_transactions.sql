SELECT t.trans_id, t.trans_date, t.card_num,
       CASE WHEN NOT EXISTS (SELECT 1 FROM cards_hist c WHERE trim(c.card_num) = t.card_num
                               AND t.trans_date BETWEEN c.effective_from AND c.effective_to) THEN 'no_card'
            WHEN NOT EXISTS (SELECT 1 FROM cards_hist c JOIN accounts_hist a ON a.account = c.account
                             WHERE trim(c.card_num) = t.card_num
                               AND t.trans_date BETWEEN c.effective_from AND c.effective_to
                               AND t.trans_date BETWEEN a.effective_from AND a.effective_to) THEN 'no_account'
            ELSE 'no_client' END AS reason
FROM transactions t
WHERE t.trans_id NOT IN (SELECT trans_id FROM enriched)
