SELECT commodity,
    count(*) AS row_count,
    count(*) - count(year) AS null_years,
    count(*) - count(state_ansi) AS null_codes,
    count(state_ansi) FILTER (state_ansi NOT IN (SELECT state_ansi FROM state_lookup)) AS unknown_codes,
    count(*) FILTER (period = 'YEAR') AS annual_rows,
    count(month) AS monthly_rows,
    count(*) - count(amount) AS blank_values,
    count(*) FILTER (is_suppressed) AS withheld_values,
    count(*) - count(DISTINCT facts) AS repeated_rows,
    min(year) AS first_year,
    max(year) AS last_year
FROM facts
GROUP BY commodity
