WITH counted AS (
    SELECT * FROM facts JOIN state_lookup USING (state_ansi) WHERE is_counted
),
first_reports AS (
    SELECT state, min(received_at) AS since FROM counted GROUP BY state
),
downloads AS (
    SELECT request_id, requested_at, year_from, year_to,
        CASE WHEN len(states) > 0 THEN states
            ELSE (SELECT list(state ORDER BY state)[:3] FROM first_reports WHERE since <= requested_at)
        END AS states,
        unnest(list_distinct(CASE WHEN len(commodities) > 0 THEN commodities ELSE ['Yogurt', 'Honey'] END)) AS commodity
    FROM dashboard_requests
    WHERE request_kind = 'download'
),
compared AS (
    SELECT request_id, state, year, commodity,
        (sum(amount) FILTER (received_at <= requested_at))::BIGINT AS total_then,
        sum(amount)::BIGINT AS total_now,
        count(*) FILTER (received_at > requested_at) AS later_reports
    FROM (SELECT *, unnest(list_distinct(states)) AS state FROM downloads) JOIN counted USING (state, commodity)
    WHERE year BETWEEN coalesce(year_from, year) AND coalesce(year_to, year)
    GROUP BY ALL
)
SELECT * EXCLUDE (later_reports),
    CASE WHEN total_then IS NULL THEN 'added' WHEN total_then <> total_now THEN 'changed' ELSE 'current' END AS status,
    later_reports
FROM compared
WHERE total_now IS NOT NULL
