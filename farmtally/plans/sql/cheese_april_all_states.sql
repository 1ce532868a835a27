SELECT state, count(commodity) AS report_count, coalesce(sum(amount), 0)::BIGINT AS total
FROM state_lookup
LEFT JOIN (SELECT * FROM facts WHERE commodity = 'Cheese' AND year = 2023 AND period = 'APR') USING (state_ansi)
GROUP BY ALL
