WITH ranked AS (
    SELECT commodity, year, state, total_production,
        (rank() OVER (PARTITION BY commodity, year ORDER BY total_production DESC))::INTEGER AS state_rank,
        total_production / sum(total_production) OVER (PARTITION BY commodity, year) AS share
    FROM positive_annual
)
SELECT ranked.*, earlier.state_rank - ranked.state_rank AS places_gained
FROM ranked LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM ranked) AS earlier USING (commodity, year, state)
