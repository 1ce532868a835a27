SELECT state, sum(amount)::BIGINT AS total
FROM facts JOIN state_lookup USING (state_ansi)
WHERE commodity = 'Cheese' AND year = 2023 AND period = 'APR'
GROUP BY ALL
