SELECT *,
    CASE
        WHEN annual_figure IS NULL THEN 'months_only'
        WHEN months = 0 THEN 'annual_only'
        WHEN months < 12 THEN 'incomplete'
        WHEN month_sum = annual_figure THEN 'equal'
        ELSE 'differs'
    END AS status
FROM (
    SELECT commodity, site_id, year, max(figure) FILTER (period = 'YEAR') AS annual_figure,
        count(month)::INTEGER AS months, (sum(figure) FILTER (period <> 'YEAR'))::BIGINT AS month_sum
    FROM latest_figures
    WHERE commodity IN ('Milk', 'Cheese')
    GROUP BY ALL
)
