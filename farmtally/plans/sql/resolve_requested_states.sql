WITH entries AS (
    SELECT asked, count(DISTINCT request_id) AS request_count
    FROM (SELECT request_id, unnest(states) AS asked FROM dashboard_requests)
    WHERE asked IS NOT NULL
    GROUP BY ALL
)
SELECT asked, request_count,
    CASE WHEN state IS NULL THEN 'none' WHEN state = asked THEN 'exact' ELSE 'ignoring_case' END AS match_kind,
    state, state_ansi
FROM entries LEFT JOIN state_lookup
    ON translate(asked, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(state, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
QUALIFY row_number() OVER (PARTITION BY asked ORDER BY state <> asked, state) = 1
