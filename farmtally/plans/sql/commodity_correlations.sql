SELECT state, a.commodity AS commodity_a, b.commodity AS commodity_b, count(*)::INTEGER AS shared_years,
    CASE WHEN count(DISTINCT a.total_production) > 1 AND count(DISTINCT b.total_production) > 1
        THEN corr(a.total_production, b.total_production)
    END AS correlation
FROM positive_annual AS a JOIN positive_annual AS b USING (state, year)
WHERE a.commodity < b.commodity
GROUP BY ALL
HAVING count(*) >= 5
