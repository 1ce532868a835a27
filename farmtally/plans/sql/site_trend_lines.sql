SELECT commodity, site_id, count(*)::INTEGER AS points, max(year) AS last_year,
    exp(regr_slope(ln(figure), year)) AS growth_factor,
    exp(regr_intercept(ln(figure), year) + regr_slope(ln(figure), year) * (max(year) + 1)) AS projection
FROM latest_figures
WHERE period = 'YEAR' AND figure > 0
GROUP BY ALL
HAVING count(*) >= 3
