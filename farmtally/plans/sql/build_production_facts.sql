SELECT commodity, year, period, state_ansi, site_id, amount, is_suppressed FROM facts
