WITH only_annual AS (
    SELECT *
    FROM facts ANTI JOIN (SELECT * FROM facts WHERE is_counted) USING (commodity, site_id, year, state_ansi)
    WHERE NOT is_counted AND period = 'YEAR' AND figure IS NOT NULL AND site_id IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY commodity, site_id, year, state_ansi ORDER BY received_at DESC, figure DESC
    ) = 1
)
SELECT state, year, commodity, count(*) AS sites, sum(figure)::BIGINT AS missed_total,
    coalesce(max(total_production), 0) AS counted_total,
    CASE WHEN missed_total + counted_total > 0 THEN missed_total / (missed_total + counted_total) END AS missed_share
FROM only_annual JOIN state_lookup USING (state_ansi) LEFT JOIN annual USING (state, year, commodity)
GROUP BY state, year, commodity
