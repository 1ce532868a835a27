SELECT commodity, year, count(*) AS sites,
    sum(site_total / whole) FILTER (place <= 10) AS top_ten_share,
    sum((site_total / whole) ** 2) AS hhi,
    median(site_total::DOUBLE) AS median_total,
    min(place) FILTER (2 * running >= whole) AS sites_for_half
FROM (
    SELECT *, row_number() OVER by_size AS place, sum(site_total) OVER by_size AS running,
        sum(site_total) OVER (PARTITION BY commodity, year) AS whole
    FROM site_totals
    WINDOW by_size AS (PARTITION BY commodity, year ORDER BY site_total DESC, site_id)
)
GROUP BY commodity, year
