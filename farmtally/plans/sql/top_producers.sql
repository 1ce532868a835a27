WITH chosen AS (
    SELECT state, commodity, coalesce(total_production, 0) AS total_production, year
    FROM annual
    WHERE commodity IN ('Yogurt', 'Honey')
)
SELECT (row_number() OVER (ORDER BY total_production DESC, state, commodity))::INTEGER AS position, *
FROM chosen
WHERE year = (SELECT least(max(year), 2023) FROM chosen)
QUALIFY position <= 10
