SELECT file_date, passport, entry_dt FROM blacklist_parsed
