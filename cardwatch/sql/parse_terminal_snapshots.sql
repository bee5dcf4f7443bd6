SELECT * FROM terminal_snaps
