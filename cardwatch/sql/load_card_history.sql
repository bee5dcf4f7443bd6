SELECT card_num, account, effective_from, effective_to, deleted_flg FROM cards_hist
