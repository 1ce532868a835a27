SELECT site_id, year, len(seen)::INTEGER AS months_seen,
    coalesce(array_to_string([
        name FOR name IN string_split('JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC', ' ')
        IF NOT list_contains(seen, name)
    ], ','), '') AS missing_months,
    CASE WHEN len(seen) = 12 THEN last_arrival END AS completed_at
FROM (
    SELECT site_id, year, list(period) AS seen, max(arrival) AS last_arrival
    FROM (
        SELECT site_id, year, period, min(received_at) AS arrival
        FROM facts
        WHERE commodity = 'Milk' AND site_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
