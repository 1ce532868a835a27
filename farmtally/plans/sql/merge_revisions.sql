SELECT commodity, site_id, year, period, state_ansi, value, revision_id
FROM winning_revisions
WHERE change_kind = 'UPSERT'
UNION ALL
SELECT commodity, site_id, year, period, state_ansi, value, NULL
FROM latest_reports ANTI JOIN winning_revisions USING (commodity, site_id, year, period)
