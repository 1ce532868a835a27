WITH monthly AS (
    SELECT commodity, state, year, month, sum(amount) AS total
    FROM facts JOIN state_lookup USING (state_ansi)
    WHERE commodity IN ('Milk', 'Cheese') AND month IS NOT NULL
    GROUP BY ALL
),
complete AS (
    SELECT commodity, state, year, avg(total) AS mean FROM monthly GROUP BY ALL HAVING count(*) FILTER (total > 0) = 12
)
SELECT commodity, state, month, count(*)::INTEGER AS complete_years, avg(total / mean) AS month_index
FROM monthly JOIN complete USING (commodity, state, year)
GROUP BY ALL
