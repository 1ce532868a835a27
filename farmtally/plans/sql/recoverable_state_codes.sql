WITH homes AS (
    SELECT commodity, site_id, min(state_ansi) AS home
    FROM facts SEMI JOIN state_lookup USING (state_ansi)
    WHERE is_counted
    GROUP BY ALL
    HAVING count(DISTINCT state_ansi) = 1
)
SELECT state, year, commodity, count(*) AS reports, coalesce(sum(amount), 0)::BIGINT AS total
FROM (SELECT * FROM facts ANTI JOIN state_lookup USING (state_ansi) WHERE is_counted)
JOIN homes USING (commodity, site_id)
JOIN state_lookup ON state_lookup.state_ansi = home
GROUP BY ALL
