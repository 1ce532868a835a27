SELECT site_id, year, month, figure,
    (sum(figure) OVER twelve_months)::BIGINT AS rolling_total,
    (count(*) OVER twelve_months)::INTEGER AS months_present,
    max(figure) OVER (PARTITION BY site_id ORDER BY month_no RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS year_ago
FROM milk_months
WINDOW twelve_months AS (PARTITION BY site_id ORDER BY month_no RANGE 11 PRECEDING)
