SELECT sum(amount)::BIGINT AS production, year FROM facts WHERE commodity = 'Coffee' GROUP BY ALL
