SELECT file_id, commodity, year, period, state_ansi, amount, is_suppressed FROM file_facts
