WITH last_figures AS (
    SELECT commodity, state, site_id, year, period, month, figure
    FROM facts JOIN state_lookup USING (state_ansi)
    WHERE commodity IN ('Milk', 'Cheese') AND site_id IS NOT NULL AND year IS NOT NULL AND figure IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY commodity, state, site_id, year, period ORDER BY received_at DESC, figure DESC
    ) = 1
),
site_months AS (
    SELECT commodity, state, site_id, year, m::INTEGER AS m, (m + 2) // 3 AS q,
        max(figure) FILTER (month = m) AS monthly,
        max(figure) FILTER (
            period = ['JAN THRU MAR', 'APR THRU JUN', 'JUL THRU SEP', 'OCT THRU DEC'][(m + 2) // 3]
        ) AS quarterly,
        max(figure) FILTER (period = 'YEAR') AS yearly
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM last_figures)
    GROUP BY ALL
),
after_quarters AS (
    SELECT *, CASE WHEN monthly IS NULL AND quarterly IS NOT NULL THEN
        greatest(quarterly - coalesce(sum(monthly) OVER w, 0), 0) / count_if(monthly IS NULL) OVER w
    END AS of_quarter
    FROM site_months
    WINDOW w AS (PARTITION BY commodity, state, site_id, year, q)
),
after_year AS (
    SELECT *, CASE WHEN coalesce(monthly, of_quarter) IS NULL AND yearly IS NOT NULL THEN
        greatest(yearly - coalesce(sum(monthly) OVER w, 0) - coalesce(round(sum(of_quarter) OVER w), 0), 0)
            / count_if(coalesce(monthly, of_quarter) IS NULL) OVER w
    END AS of_year
    FROM after_quarters
    WINDOW w AS (PARTITION BY commodity, state, site_id, year)
)
SELECT commodity, state, year, m AS month, count(*) AS sites, coalesce(sum(monthly), 0)::BIGINT AS reported,
    coalesce(sum(coalesce(of_quarter, of_year)), 0) AS estimated
FROM after_year
WHERE coalesce(monthly, of_quarter, of_year) IS NOT NULL
GROUP BY ALL
