SELECT *,
    CASE WHEN sum(total) OVER whole_year > 0
        THEN sum(total) OVER (whole_year ORDER BY months_after) / sum(total) OVER whole_year
    END AS share_known
FROM (
    SELECT commodity, year,
        least(greatest((year(received_at) - year) * 12 + month(received_at) - month, 0), 12)::INTEGER AS months_after,
        count(*) AS reports, coalesce(sum(amount), 0)::BIGINT AS total
    FROM facts
    WHERE commodity IN ('Milk', 'Cheese') AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
WINDOW whole_year AS (PARTITION BY commodity, year)
