SELECT state, commodity, year, total_production,
    total_production - earlier AS yearly_change,
    CASE WHEN earlier > 0 THEN (total_production - earlier) / earlier END AS growth,
    avg(total_production) OVER (PARTITION BY state, commodity ORDER BY year RANGE 4 PRECEDING) AS moving_average
FROM annual
LEFT JOIN (SELECT state, commodity, year + 1 AS year, total_production AS earlier FROM annual)
    USING (state, commodity, year)
WHERE year IS NOT NULL AND total_production IS NOT NULL
