WITH chosen AS (SELECT * FROM annual WHERE commodity IN ('Yogurt', 'Honey'))
SELECT 'trend' AS panel, (row_number() OVER (ORDER BY commodity, year))::INTEGER AS position,
    NULL::VARCHAR AS state, year, commodity, coalesce(sum(total_production), 0)::BIGINT AS total_production
FROM chosen
WHERE year >= 2000
GROUP BY commodity, year
UNION ALL
SELECT 'top', (row_number() OVER (ORDER BY coalesce(total_production, 0) DESC, state, commodity))::INTEGER AS place,
    state, year, commodity, coalesce(total_production, 0)
FROM chosen
WHERE year = (SELECT max(year) FROM chosen)
QUALIFY place <= 10
UNION ALL
SELECT 'table', (row_number() OVER (ORDER BY state, year DESC, commodity))::INTEGER, *
FROM chosen
WHERE year >= 2000 AND total_production IS NOT NULL AND state IN ('CORVANNA', 'WYNDRALE', 'NEW TAVRISH')
