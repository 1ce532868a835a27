WITH kept AS (
    SELECT *,
        if(grid.descending, -1, 1) * CASE grid.sort_column
            WHEN 'state' THEN dense_rank() OVER (PARTITION BY request_id ORDER BY state)
            WHEN 'commodity' THEN dense_rank() OVER (PARTITION BY request_id ORDER BY commodity)
            WHEN 'year' THEN year
            WHEN 'total_production' THEN total_production
        END AS chosen_key
    FROM selected_rows
    WHERE contains(lower(state), lower(coalesce(grid.state_contains, '')))
)
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY chosen_key, state, year DESC, commodity))::INTEGER AS position,
    state, year, commodity, total_production, count(*) OVER (PARTITION BY request_id) AS matching_rows
FROM kept
QUALIFY (position - 1) // 10 = coalesce(grid.page_no, 0)
