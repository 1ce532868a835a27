SELECT commodity, year, outcome, count(*) AS row_count, coalesce(sum(amount), 0)::BIGINT AS total
FROM (
    SELECT *,
        CASE
            WHEN state_ansi IS NULL THEN 'null_code'
            WHEN state_ansi NOT IN (SELECT state_ansi FROM state_lookup) THEN 'unknown_code'
            WHEN commodity IN ('Milk', 'Cheese') AND period = 'YEAR' THEN 'annual_row'
            WHEN commodity IN ('Milk', 'Cheese') AND period IS NULL THEN 'null_period'
            ELSE 'kept'
        END AS outcome
    FROM facts
)
GROUP BY ALL
