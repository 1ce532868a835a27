SELECT state, year, period, sum(amount)::BIGINT AS total, count(*) AS report_count
FROM facts JOIN state_lookup USING (state_ansi)
WHERE commodity = 'Cheese' AND year IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
HAVING sum(amount) > 100_000_000
