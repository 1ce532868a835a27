WITH present AS (SELECT DISTINCT commodity, year, state_ansi FROM reports WHERE year IS NOT NULL),
calendar AS (
    SELECT commodity, year, list(state_ansi) AS codes, bool_or(state_ansi IS NULL) AS uncertain
    FROM present
    GROUP BY ALL
)
SELECT commodity, year, state,
    (
        SELECT max(p.year) FROM present AS p
        WHERE p.commodity = calendar.commodity AND p.state_ansi = state_lookup.state_ansi AND p.year < calendar.year
    ) AS last_reported,
    uncertain
FROM calendar JOIN state_lookup ON NOT list_contains(codes, state_ansi)
