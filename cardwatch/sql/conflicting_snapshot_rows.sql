SELECT snapshot_date, terminal_id, count(*) AS listings,
       count(DISTINCT (terminal_type, terminal_city, terminal_address)) AS variants,
       count(DISTINCT (terminal_type, terminal_city, terminal_address)) > 1 AS conflicting
FROM terminal_rows GROUP BY 1, 2 HAVING count(*) >= 2
