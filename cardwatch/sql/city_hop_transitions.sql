SELECT card_num, trans_id AS from_trans_id, nxt_id AS to_trans_id, terminal_city AS from_city, nxt_city AS to_city,
       CAST(epoch(nxt_date) - epoch(trans_date) AS BIGINT) AS seconds_apart
FROM (SELECT *, lead(trans_id) OVER w AS nxt_id, lead(terminal_city) OVER w AS nxt_city, lead(trans_date) OVER w AS nxt_date
      FROM tx_city WHERE card_num IS NOT NULL WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id))
WHERE terminal_city IS NOT NULL AND nxt_city IS NOT NULL AND terminal_city <> nxt_city
  AND epoch(nxt_date) - epoch(trans_date) < 3600
