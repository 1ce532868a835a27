SELECT request_id, commodity, year, coalesce(national, 0)::BIGINT AS total_production
FROM selected_commodities
JOIN (SELECT commodity, year, sum(total_production) AS national FROM annual GROUP BY ALL) USING (commodity)
WHERE year BETWEEN coalesce(year_from, year) AND coalesce(year_to, year)
