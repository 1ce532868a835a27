SELECT sum(amount)::BIGINT AS total
FROM facts
SEMI JOIN state_lookup USING (state_ansi)
SEMI JOIN (SELECT state_ansi FROM facts WHERE commodity = 'Cheese' AND year = 2023) USING (state_ansi)
WHERE commodity = 'Yogurt' AND year = 2022
