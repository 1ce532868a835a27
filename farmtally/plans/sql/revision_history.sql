SELECT revision_id, commodity, site_id, year, period,
    (row_number() OVER versions)::INTEGER AS version_no,
    change_kind,
    revised_at AS valid_from,
    lead(revised_at) OVER versions AS valid_to,
    amount,
    amount - lag(amount) OVER versions AS amount_change
FROM valid_revisions
WINDOW versions AS (PARTITION BY commodity, site_id, year, period ORDER BY revised_at, revision_id)
