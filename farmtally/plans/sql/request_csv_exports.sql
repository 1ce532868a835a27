SELECT request_id, count(state) AS row_count,
    concat('State,Year,commodity,total_production', chr(10), string_agg(
        if(regexp_matches(state, '[,"\r\n]'), '"' || replace(state, '"', '""') || '"', state)
            || ',' || year || ',' || commodity || ',' || total_production || chr(10),
        '' ORDER BY state, year DESC, commodity
    )) AS csv_text
FROM dashboard_requests LEFT JOIN selected_rows USING (request_id)
WHERE request_kind = 'download'
GROUP BY request_id
