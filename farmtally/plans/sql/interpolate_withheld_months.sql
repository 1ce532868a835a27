WITH holes AS (
    SELECT site_id, year, month, year * 12::BIGINT + month AS month_no
    FROM facts
    WHERE commodity = 'Milk' AND site_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY site_id, year, month
    HAVING count(figure) = 0
)
SELECT holes.site_id, holes.year, holes.month,
    holes.month_no - back.month_no AS months_back,
    ahead.month_no - holes.month_no AS months_ahead,
    (back.figure::DOUBLE * months_ahead + ahead.figure::DOUBLE * months_back) / (months_back + months_ahead) AS estimate
FROM holes
ASOF LEFT JOIN milk_months AS back ON back.site_id = holes.site_id AND holes.month_no > back.month_no
ASOF LEFT JOIN milk_months AS ahead ON ahead.site_id = holes.site_id AND holes.month_no < ahead.month_no
