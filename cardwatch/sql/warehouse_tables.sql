-- Warehouse tables derived from the raw feeds by a full load from empty, in plain SQL.
-- Shared definitions for the per-query statements in this folder.
txn_checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(file_name, 'transactions_[0-9]{8}\.txt')
             THEN try_strptime(substr(file_name, 14, 8), '%d%m%Y') END AS file_date,
        CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_cast(transaction_date AS TIMESTAMP) END AS parsed_date,
        replace(split_part(regexp_replace(regexp_replace(amount, '([0-9]) +([0-9])', '\1\2', 'g'),
                                          '([0-9]) +([0-9])', '\1\2', 'g'), ' ', 1), ',', '.') AS amount_text
    FROM txn_feed
),
txn_typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(amount_text, '[+-]?0*[0-9]{1,16}(\.[0-9]{1,2})?')
             THEN try_cast(amount_text AS DECIMAL(18,2)) END AS parsed_amt
    FROM txn_checked
),
txn_valid AS (
    SELECT transaction_id AS trans_id, parsed_date AS trans_date, parsed_amt AS amt, card_num, oper_type,
           oper_result, terminal, file_date
    FROM txn_typed
    WHERE file_date IS NOT NULL AND parsed_date IS NOT NULL AND parsed_amt IS NOT NULL
),
txn_ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY trans_id ORDER BY file_date DESC, trans_date DESC NULLS LAST,
            card_num DESC NULLS LAST, oper_type DESC NULLS LAST, amt DESC NULLS LAST,
            oper_result DESC NULLS LAST, terminal DESC NULLS LAST) AS rn,
        min(file_date) OVER (PARTITION BY trans_id) AS first_date,
        max(file_date) OVER (PARTITION BY trans_id) AS last_date
    FROM txn_valid
),
transactions AS (
    SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal,
           first_date AS create_dt, CASE WHEN first_date <> last_date THEN last_date END AS update_dt
    FROM txn_ranked WHERE rn = 1
),
blacklist_parsed AS (
    SELECT try_strptime(substr(file_name, 20, 8), '%d%m%Y') AS file_date, passport, min(entry_date) AS entry_dt
    FROM blacklist_feed
    WHERE regexp_full_match(file_name, 'passport_blacklist_[0-9]{8}\.xlsx') AND passport IS NOT NULL
      AND try_strptime(substr(file_name, 20, 8), '%d%m%Y') IS NOT NULL
    GROUP BY 1, 2
),
passport_blacklist AS (
    SELECT g.passport AS passport_num, f.entry_dt, g.create_dt, g.update_dt
    FROM (SELECT passport, min(file_date) AS create_dt,
                 CASE WHEN count(*) > 1 THEN max(file_date) END AS update_dt
          FROM blacklist_parsed GROUP BY passport) g
    JOIN blacklist_parsed f ON f.passport = g.passport AND f.file_date = g.create_dt
),
terminal_rows AS (
    SELECT try_strptime(substr(file_name, 11, 8), '%d%m%Y') AS snapshot_date, terminal_id, terminal_type,
           terminal_city, terminal_address
    FROM terminal_feed
    WHERE regexp_full_match(file_name, 'terminals_[0-9]{8}\.xlsx')
      AND try_strptime(substr(file_name, 11, 8), '%d%m%Y') IS NOT NULL
),
terminal_snaps AS (
    SELECT snapshot_date, terminal_id, terminal_type, terminal_city, terminal_address FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_date, terminal_id ORDER BY terminal_type DESC NULLS LAST,
            terminal_city DESC NULLS LAST, terminal_address DESC NULLS LAST) AS rn
        FROM terminal_rows) WHERE rn = 1
),
snap_calendar AS (
    SELECT d, lag(d) OVER (ORDER BY d) AS prev_d, lead(d) OVER (ORDER BY d) AS next_d
    FROM (SELECT DISTINCT snapshot_date AS d FROM terminal_snaps)
),
terminal_starts AS (
    SELECT s.terminal_id, s.terminal_type, s.terminal_city, s.terminal_address, s.snapshot_date AS effective_from,
           'N' AS deleted_flg
    FROM terminal_snaps s JOIN snap_calendar c ON c.d = s.snapshot_date
    LEFT JOIN terminal_snaps p ON p.terminal_id = s.terminal_id AND p.snapshot_date = c.prev_d
    WHERE p.terminal_id IS NULL OR p.terminal_type IS DISTINCT FROM s.terminal_type
       OR p.terminal_city IS DISTINCT FROM s.terminal_city OR p.terminal_address IS DISTINCT FROM s.terminal_address
    UNION ALL
    SELECT s.terminal_id, s.terminal_type, s.terminal_city, s.terminal_address, c.next_d, 'Y'
    FROM terminal_snaps s JOIN snap_calendar c ON c.d = s.snapshot_date
    LEFT JOIN terminal_snaps n ON n.terminal_id = s.terminal_id AND n.snapshot_date = c.next_d
    WHERE c.next_d IS NOT NULL AND n.terminal_id IS NULL
),
terminals_hist AS (
    SELECT *, coalesce(lead(effective_from) OVER (PARTITION BY terminal_id ORDER BY effective_from)
                       - INTERVAL 1 SECOND, TIMESTAMP '2999-12-31 00:00:00') AS effective_to
    FROM terminal_starts
),
cards_hist AS (
    SELECT card_num, account, effective_from,
           coalesce(lead(effective_from) OVER (PARTITION BY card_num ORDER BY effective_from) - INTERVAL 1 SECOND,
                    TIMESTAMP '2999-12-31 00:00:00') AS effective_to, 'N' AS deleted_flg
    FROM (SELECT card_num, max(account) AS account, coalesce(update_dt, create_dt) AS effective_from
          FROM src_cards GROUP BY card_num, coalesce(update_dt, create_dt))
),
accounts_hist AS (
    SELECT account, valid_to, client, effective_from,
           coalesce(lead(effective_from) OVER (PARTITION BY account ORDER BY effective_from) - INTERVAL 1 SECOND,
                    TIMESTAMP '2999-12-31 00:00:00') AS effective_to, 'N' AS deleted_flg
    FROM (SELECT account, valid_to, client, effective_from FROM (
            SELECT account, valid_to, client, coalesce(update_dt, create_dt) AS effective_from,
                   row_number() OVER (PARTITION BY account, coalesce(update_dt, create_dt)
                                      ORDER BY valid_to DESC NULLS LAST, client DESC NULLS LAST) AS rn
            FROM src_accounts) WHERE rn = 1)
),
clients_hist AS (
    SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
           effective_from,
           coalesce(lead(effective_from) OVER (PARTITION BY client_id ORDER BY effective_from) - INTERVAL 1 SECOND,
                    TIMESTAMP '2999-12-31 00:00:00') AS effective_to, 'N' AS deleted_flg
    FROM (SELECT * EXCLUDE (rn) FROM (
            SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
                   coalesce(update_dt, create_dt) AS effective_from,
                   row_number() OVER (PARTITION BY client_id, coalesce(update_dt, create_dt)
                       ORDER BY last_name DESC NULLS LAST, first_name DESC NULLS LAST, patronymic DESC NULLS LAST,
                                date_of_birth DESC NULLS LAST, passport_num DESC NULLS LAST,
                                passport_valid_to DESC NULLS LAST, phone DESC NULLS LAST) AS rn
            FROM src_clients) WHERE rn = 1)
),
enriched AS (
    SELECT t.trans_id, t.trans_date, t.card_num, t.oper_result, t.amt, t.terminal, a.account, a.valid_to,
           k.client_id, k.passport_num, k.passport_valid_to,
           coalesce(k.last_name, '') || ' ' || coalesce(k.first_name, '') || ' ' || coalesce(k.patronymic, '') AS fio,
           k.phone
    FROM transactions t
    JOIN cards_hist c ON trim(c.card_num) = t.card_num AND t.trans_date BETWEEN c.effective_from AND c.effective_to
    JOIN accounts_hist a ON a.account = c.account AND t.trans_date BETWEEN a.effective_from AND a.effective_to
    JOIN clients_hist k ON k.client_id = a.client AND t.trans_date BETWEEN k.effective_from AND k.effective_to
),
tx_city AS (
    SELECT t.*, h.terminal_city, h.deleted_flg
    FROM transactions t LEFT JOIN terminals_hist h
      ON h.terminal_id = t.terminal AND t.trans_date BETWEEN h.effective_from AND h.effective_to
),
city_hops AS (
    SELECT a.trans_id, a.card_num, a.trans_date FROM tx_city a
    WHERE a.terminal_city IS NOT NULL AND EXISTS (
        SELECT 1 FROM tx_city b
        WHERE b.card_num = a.card_num AND b.terminal_city <> a.terminal_city
          AND abs(epoch(b.trans_date) - epoch(a.trans_date)) < 3600)
),
reject_runs AS (
    SELECT trans_id, card_num, trans_date FROM (
        SELECT trans_id, card_num, trans_date, list(oper_result) OVER w AS results, first(trans_date) OVER w AS began
        FROM transactions WHERE card_num IS NOT NULL
        WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id ROWS 3 PRECEDING))
    WHERE results = ['REJECT', 'REJECT', 'REJECT', 'SUCCESS'] AND epoch(trans_date) - epoch(began) < 1200
),
hits AS (
    SELECT e.*, 1 AS rule FROM enriched e
    WHERE trans_date > passport_valid_to OR passport_num IN (SELECT passport_num FROM passport_blacklist)
    UNION ALL SELECT e.*, 2 FROM enriched e WHERE trans_date > valid_to
    UNION ALL SELECT e.*, 3 FROM enriched e WHERE trans_id IN (SELECT trans_id FROM city_hops)
    UNION ALL SELECT e.*, 4 FROM enriched e WHERE trans_id IN (SELECT trans_id FROM reject_runs)
)
