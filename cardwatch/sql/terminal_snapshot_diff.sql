SELECT s.snapshot_date, s.terminal_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM terminal_snaps e WHERE e.terminal_id = s.terminal_id AND e.snapshot_date < s.snapshot_date) THEN 'new'
            WHEN p.terminal_id IS NULL THEN 'returned'
            ELSE 'changed' END AS change_kind
FROM terminal_snaps s JOIN snap_calendar c ON c.d = s.snapshot_date
LEFT JOIN terminal_snaps p ON p.terminal_id = s.terminal_id AND p.snapshot_date = c.prev_d
WHERE p.terminal_id IS NULL OR p.terminal_type IS DISTINCT FROM s.terminal_type
   OR p.terminal_city IS DISTINCT FROM s.terminal_city OR p.terminal_address IS DISTINCT FROM s.terminal_address
UNION ALL
SELECT c.next_d, s.terminal_id, 'deleted'
FROM terminal_snaps s JOIN snap_calendar c ON c.d = s.snapshot_date
LEFT JOIN terminal_snaps n ON n.terminal_id = s.terminal_id AND n.snapshot_date = c.next_d
WHERE c.next_d IS NOT NULL AND n.terminal_id IS NULL
