WITH counted_once AS (
    SELECT commodity, year, period, state_ansi, value FROM merge_revisions
    UNION ALL
    SELECT commodity, year, period, state_ansi, value FROM reports
    WHERE site_id IS NULL OR year IS NULL OR period IS NULL
),
restated_totals AS (
    SELECT state, year, commodity,
        sum(CASE WHEN regexp_full_match(bare, '[+-]?[0-9]{1,15}') THEN bare::BIGINT WHEN bare <> '' THEN 0 END)::BIGINT
            AS restated
    FROM (SELECT *, trim(replace(value, ',', ''), ' ') AS bare FROM counted_once) JOIN state_lookup USING (state_ansi)
    WHERE commodity NOT IN ('Milk', 'Cheese') OR period <> 'YEAR'
    GROUP BY ALL
)
SELECT state, year, commodity, max(total_production) AS published, max(restated) AS restated,
    coalesce(max(restated), 0) - coalesce(max(total_production), 0) AS difference
FROM (SELECT * FROM annual UNION ALL BY NAME SELECT * FROM restated_totals)
GROUP BY state, year, commodity
