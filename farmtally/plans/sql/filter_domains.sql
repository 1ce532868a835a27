SELECT 'state' AS dimension, (row_number() OVER (ORDER BY state))::INTEGER AS position, state AS value
FROM annual GROUP BY state
UNION ALL SELECT 'commodity', (row_number() OVER (ORDER BY commodity))::INTEGER, commodity
FROM annual GROUP BY commodity
UNION ALL SELECT 'min_year', 1, min(year)::VARCHAR FROM annual
UNION ALL SELECT 'max_year', 1, max(year)::VARCHAR FROM annual
