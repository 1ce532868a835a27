SELECT (place // 10)::INTEGER AS page_no, (place % 10 + 1)::INTEGER AS row_on_page,
    state, year, commodity, total_production, format('{:,}', total_production) AS total_text
FROM (
    SELECT *, row_number() OVER (ORDER BY total_production DESC, state, year DESC NULLS LAST, commodity) - 1 AS place
    FROM annual
    WHERE total_production IS NOT NULL
)
