SELECT commodity, year, coalesce(sum(total_production), 0)::BIGINT AS total_production
FROM annual
WHERE commodity IN ('Yogurt', 'Honey') AND year BETWEEN 2000 AND 2023
GROUP BY ALL
