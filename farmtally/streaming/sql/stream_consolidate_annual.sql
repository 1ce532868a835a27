SELECT state, year, commodity, sum(amount)::BIGINT AS total_production, count(*) AS report_count,
    max(received_at) AS last_received
FROM facts JOIN state_lookup USING (state_ansi)
WHERE is_counted
GROUP BY ALL
