SELECT commodity, site_id, year, period, revision_id, state_ansi, amount
FROM winning_revisions
WHERE change_kind = 'UPSERT'
