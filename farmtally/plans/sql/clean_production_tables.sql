SELECT commodity, year, period, state_ansi, site_id, received_at, replace(value, ',', '') AS value FROM reports
