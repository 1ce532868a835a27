SELECT sum(amount)::BIGINT AS total, (sum(amount) FILTER (period <> 'YEAR'))::BIGINT AS total_without_annual
FROM facts
WHERE commodity = 'Milk' AND year = 2023
