SELECT state, year, commodity, sum(amount)::BIGINT AS total_production
FROM file_facts JOIN state_lookup USING (state_ansi)
WHERE commodity NOT IN ('Milk', 'Cheese') OR period <> 'YEAR'
GROUP BY ALL
