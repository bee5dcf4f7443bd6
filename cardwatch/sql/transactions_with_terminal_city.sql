SELECT trans_id, trans_date, card_num, terminal, terminal_city, deleted_flg FROM tx_city
