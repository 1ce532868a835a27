SELECT (row_number() OVER (ORDER BY year DESC NULLS LAST, state, commodity))::INTEGER AS position,
    1 AS page_no, position - 10 AS row_on_page, *, format('{:,}', total_production) AS total_text
FROM annual
WHERE total_production IS NOT NULL
QUALIFY position BETWEEN 11 AND 20
