WITH RECURSIVE growth AS (
    SELECT state, year, ln(total_production / earlier) AS rate
    FROM positive_annual
    JOIN (SELECT state, commodity, year + 1 AS year, total_production AS earlier FROM positive_annual)
        USING (state, commodity, year)
    WHERE commodity = 'Honey'
),
linked AS (
    SELECT a.state, b.state AS other
    FROM growth AS a JOIN growth AS b USING (year)
    WHERE a.state <> b.state
    GROUP BY a.state, b.state
    HAVING count(*) >= 10 AND min(a.rate) < max(a.rate) AND min(b.rate) < max(b.rate) AND corr(a.rate, b.rate) >= 0.5
),
reached(state, other) AS (
    SELECT state, state FROM growth
    UNION
    SELECT reached.state, linked.other FROM reached JOIN linked ON linked.state = reached.other
)
SELECT state, count(linked.other)::INTEGER AS links, min(reached.other) AS group_name, count(*)::INTEGER AS group_size
FROM reached LEFT JOIN linked USING (state, other)
GROUP BY state
