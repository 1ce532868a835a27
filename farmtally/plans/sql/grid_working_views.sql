WITH kept AS (
    SELECT 'dairy' AS view_name, -total_production AS sorted_by, *
    FROM annual
    WHERE state IN ('CORVANNA', 'WYNDRALE', 'NEW TAVRISH') AND commodity IN ('Milk', 'Cheese')
        AND year BETWEEN 1990 AND 2023 AND year <> 2020 AND total_production > 500000000
        AND (contains(lower(state), 'van') OR ends_with(lower(state), 'rale'))
    UNION ALL
    SELECT 'defaults', year, * EXCLUDE (position)
    FROM detail_rows
    WHERE starts_with(lower(commodity), 'hon') AND total_production <> 0
)
SELECT view_name,
    (row_number() OVER (PARTITION BY view_name ORDER BY sorted_by, state, year DESC, commodity))::INTEGER AS position,
    (position - 1) // 10 AS page_no, state, year, commodity, total_production,
    format('{:,}', total_production) AS total_text, count(*) OVER (PARTITION BY view_name) AS matching_rows
FROM kept
