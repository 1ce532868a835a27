SELECT 1 AS line_no, 'State,Year,commodity,total_production' AS line
UNION ALL
SELECT position + 1, concat_ws(
    ',', if(regexp_matches(state, '[,"]'), '"' || replace(state, '"', '""') || '"', state),
    year, commodity, total_production
)
FROM detail_rows
