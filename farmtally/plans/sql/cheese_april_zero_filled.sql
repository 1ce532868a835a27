SELECT state, coalesce(sum(amount), 0)::BIGINT AS cheese_production
FROM state_lookup LEFT JOIN (SELECT * FROM facts WHERE commodity = 'Cheese') USING (state_ansi)
WHERE (year = 2023 AND period = 'APR') OR year IS NULL
GROUP BY ALL
