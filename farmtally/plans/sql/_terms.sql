-- Terms that every statement in the sql folders may use. The dialect is DuckDB's.
WITH reports AS (
    SELECT 'Milk' AS commodity, * FROM milk_production
    UNION ALL BY NAME SELECT 'Cheese' AS commodity, * FROM cheese_production
    UNION ALL BY NAME SELECT 'Honey' AS commodity, * FROM honey_production
    UNION ALL BY NAME SELECT 'Coffee' AS commodity, * FROM coffee_production
    UNION ALL BY NAME SELECT 'Yogurt' AS commodity, * FROM yogurt_production
),
facts AS (
    SELECT *,
        trim(replace(value, ',', ''), ' ') AS bare,
        CASE WHEN regexp_full_match(bare, '[+-]?[0-9]{1,15}') THEN bare::BIGINT END AS figure,
        CASE WHEN bare <> '' THEN coalesce(figure, 0) END AS amount,
        amount IS NOT NULL AND figure IS NULL AS is_suppressed,
        list_position(string_split('JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC', ' '), period) AS month,
        commodity NOT IN ('Milk', 'Cheese') OR coalesce(period <> 'YEAR', false) AS is_counted
    FROM reports
),
annual AS (
    SELECT state, year, commodity, sum(amount)::BIGINT AS total_production
    FROM facts JOIN state_lookup USING (state_ansi)
    WHERE is_counted
    GROUP BY ALL
),
positive_annual AS (
    SELECT * FROM annual WHERE year IS NOT NULL AND total_production > 0
),
default_states AS (
    SELECT DISTINCT state FROM annual ORDER BY state LIMIT 3
),
latest_figures AS (
    SELECT commodity, site_id, year, period, month, year * 12::BIGINT + month AS month_no, figure
    FROM facts
    WHERE site_id IS NOT NULL AND year IS NOT NULL AND figure IS NOT NULL AND (period = 'YEAR' OR month IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY commodity, site_id, year, period ORDER BY received_at DESC, figure DESC) = 1
),
milk_months AS (
    SELECT * FROM latest_figures WHERE commodity = 'Milk' AND month IS NOT NULL
),
site_totals AS (
    SELECT commodity, site_id, year, sum(amount)::BIGINT AS site_total
    FROM facts
    WHERE is_counted AND site_id IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
    HAVING sum(amount) > 0
),
latest_reports AS (
    SELECT *, min(received_at) OVER (PARTITION BY commodity, site_id, year, period) AS first_received
    FROM reports
    WHERE site_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY commodity, site_id, year, period
        ORDER BY received_at DESC, value DESC NULLS LAST, state_ansi DESC NULLS LAST
    ) = 1
),
valid_revisions AS (
    SELECT DISTINCT *,
        trim(replace(value, ',', ''), ' ') AS bare,
        CASE
            WHEN change_kind = 'DELETE' THEN NULL
            WHEN regexp_full_match(bare, '[+-]?[0-9]{1,15}') THEN bare::BIGINT
            WHEN bare <> '' THEN 0
        END AS amount
    FROM production_revisions
    WHERE commodity IN ('Milk', 'Cheese', 'Honey', 'Coffee', 'Yogurt') AND change_kind IN ('UPSERT', 'DELETE')
        AND site_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
),
winning_revisions AS (
    SELECT * FROM valid_revisions
    QUALIFY row_number() OVER (
        PARTITION BY commodity, site_id, year, period ORDER BY revised_at DESC, revision_id DESC
    ) = 1
),
file_lines AS (
    SELECT file_id, file_name, commodity, line_no::INTEGER AS line_no, line,
        [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1)
        ] AS fields
    FROM (
        SELECT file_id, file_name, commodity, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
            FROM production_files
        )
    )
),
checked_lines AS (
    SELECT l.file_id, l.file_name, l.commodity, l.line_no, l.line,
        l.fields[list_position(header.fields, 'Year')] AS year_field,
        l.fields[list_position(header.fields, 'Period')] AS period_field,
        l.fields[list_position(header.fields, 'State_ANSI')] AS state_field,
        l.fields[list_position(header.fields, 'Value')] AS value_field,
        CASE
            WHEN NOT list_has_all(header.fields, ['Year', 'Period', 'State_ANSI', 'Value']) THEN 'missing_column'
            WHEN len(regexp_extract_all(l.line, '"')) % 2 = 1 THEN 'open_quote'
            WHEN len(l.fields) <> len(header.fields) THEN 'field_count'
            WHEN NOT regexp_full_match(year_field, '[0-9]{0,9}') THEN 'bad_year'
            WHEN NOT regexp_full_match(state_field, '[0-9]{0,9}') THEN 'bad_state'
            WHEN regexp_matches(value_field, '[0-9]\.[0-9]') THEN 'fraction'
        END AS reason
    FROM file_lines AS l JOIN file_lines AS header ON header.file_id = l.file_id AND header.line_no = 1
    WHERE l.line_no > 1 AND l.line <> ''
),
file_facts AS (
    SELECT file_id, commodity,
        try_cast(year_field AS INTEGER) AS year,
        nullif(period_field, '') AS period,
        try_cast(state_field AS BIGINT) AS state_ansi,
        trim(replace(value_field, ',', ''), ' ') AS bare,
        NOT regexp_full_match(bare, '([+-]?[0-9]{1,15})?') AS is_suppressed,
        CASE WHEN is_suppressed THEN 0 ELSE try_cast(bare AS BIGINT) END AS amount
    FROM checked_lines
    WHERE reason IS NULL
),
selections AS (
    SELECT * REPLACE (
        CASE WHEN len(states) > 0 THEN states ELSE (SELECT list(state) FROM default_states) END AS states,
        CASE WHEN len(commodities) > 0 THEN commodities ELSE ['Yogurt', 'Honey'] END AS commodities
    )
    FROM dashboard_requests
),
selected_commodities AS (
    SELECT *, unnest(list_distinct(commodities)) AS commodity FROM selections
),
selected_rows AS (
    SELECT request_id, grid, state, year, commodity, total_production
    FROM (SELECT *, unnest(list_distinct(states)) AS state FROM selected_commodities)
    JOIN annual USING (state, commodity)
    WHERE total_production IS NOT NULL AND year BETWEEN coalesce(year_from, year) AND coalesce(year_to, year)
)
