SELECT account, valid_to, client, effective_from, effective_to, deleted_flg FROM accounts_hist
