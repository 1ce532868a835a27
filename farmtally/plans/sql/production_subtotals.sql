SELECT commodity, ['state_decade', 'state', 'decade', 'all'][grouping(state, decade) + 1] AS level, state, decade,
    sum(total_production)::BIGINT AS total_production, count(*) AS state_years
FROM (SELECT *, (floor(year / 10) * 10)::INTEGER AS decade FROM annual)
WHERE year IS NOT NULL AND total_production IS NOT NULL
GROUP BY commodity, CUBE (state, decade)
