SELECT site_id, year, period, state_ansi, value, received_at, first_received
FROM latest_reports
WHERE commodity = 'Milk'
