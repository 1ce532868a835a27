SELECT commodity, state, year,
    (row_number() OVER (PARTITION BY commodity, state, year ORDER BY site_total DESC, site_id))::INTEGER AS position,
    site_id, site_total, site_total / sum(site_total) OVER (PARTITION BY commodity, state, year) AS share
FROM (
    SELECT commodity, state, year, site_id, sum(amount)::BIGINT AS site_total
    FROM facts JOIN state_lookup USING (state_ansi)
    WHERE is_counted AND site_id IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
WHERE site_total > 0
QUALIFY position <= 3
