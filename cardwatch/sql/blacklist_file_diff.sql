SELECT b.file_date, b.passport, 'added' AS change
FROM blacklist_parsed b
JOIN (SELECT d, lag(d) OVER (ORDER BY d) AS prev_d FROM (SELECT DISTINCT file_date AS d FROM blacklist_parsed)) cal
  ON cal.d = b.file_date
WHERE NOT EXISTS (SELECT 1 FROM blacklist_parsed p WHERE p.passport = b.passport AND p.file_date = cal.prev_d)
UNION ALL
SELECT cal.next_d, b.passport, 'removed'
FROM blacklist_parsed b
JOIN (SELECT d, lead(d) OVER (ORDER BY d) AS next_d FROM (SELECT DISTINCT file_date AS d FROM blacklist_parsed)) cal
  ON cal.d = b.file_date
WHERE cal.next_d IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM blacklist_parsed n WHERE n.passport = b.passport AND n.file_date = cal.next_d)
