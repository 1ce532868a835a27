SELECT site_id, year, month, figure, median(figure::DOUBLE) OVER site_year AS median_figure,
    if(figure > median_figure, 'high', 'low') AS direction
FROM milk_months
WINDOW site_year AS (PARTITION BY site_id, year)
QUALIFY count(*) OVER site_year >= 6 AND median_figure > 0
    AND (figure > 3 * median_figure OR 3 * figure < median_figure)
