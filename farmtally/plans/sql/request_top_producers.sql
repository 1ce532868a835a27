WITH shown AS (
    SELECT request_id, commodity, least(max(latest) OVER (PARTITION BY request_id), year_to) AS year
    FROM selected_commodities JOIN (SELECT commodity, max(year) AS latest FROM annual GROUP BY ALL) USING (commodity)
)
SELECT request_id,
    (row_number() OVER (
        PARTITION BY request_id ORDER BY coalesce(total_production, 0) DESC, state, commodity
    ))::INTEGER AS position,
    state, commodity, coalesce(total_production, 0) AS total_production, year
FROM shown JOIN annual USING (commodity, year)
QUALIFY position <= 10
