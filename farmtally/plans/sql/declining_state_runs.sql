WITH falling AS (
    SELECT *, year - row_number() OVER (PARTITION BY state, commodity ORDER BY year) AS run
    FROM positive_annual
    JOIN (SELECT state, commodity, year + 1 AS year, total_production AS earlier FROM positive_annual)
        USING (state, commodity, year)
    WHERE total_production < earlier
)
SELECT state, commodity, min(year) AS first_year, max(year) AS last_year,
    arg_min(earlier, year) AS total_before, arg_max(total_production, year) AS total_after,
    max(year) = max(latest) AS ongoing
FROM falling JOIN (SELECT commodity, max(year) AS latest FROM positive_annual GROUP BY ALL) USING (commodity)
GROUP BY state, commodity, run
HAVING count(*) >= 3
