WITH spans AS (
    SELECT commodity, site_id, max(year)::BIGINT - min(year) + 1 AS span,
        max(year) < max(max(year)) OVER (PARTITION BY commodity) AS has_closed
    FROM reports
    WHERE site_id IS NOT NULL AND year IS NOT NULL
    GROUP BY commodity, site_id
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY commodity ORDER BY years_active) AS surviving
FROM (
    SELECT commodity, years_active, count(*) AS at_risk, count(*) FILTER (has_closed AND span = years_active) AS closed
    FROM (SELECT DISTINCT commodity, span AS years_active FROM spans) JOIN spans USING (commodity)
    WHERE span >= years_active
    GROUP BY ALL
)
