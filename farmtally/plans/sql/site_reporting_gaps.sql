WITH reported AS (
    SELECT DISTINCT commodity, site_id, year * 12::BIGINT + month AS month_no, year, month
    FROM facts
    WHERE commodity IN ('Milk', 'Cheese') AND site_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
)
SELECT commodity, site_id, year + month // 12 AS from_year, month % 12 + 1 AS from_month,
    lead(month_no) OVER (PARTITION BY commodity, site_id ORDER BY month_no) - month_no - 1 AS months_missing
FROM reported
QUALIFY months_missing > 0
