SELECT state, year, commodity,
    json_object('State', state, 'Year', year, 'commodity', commodity, 'total_production', total_production)::VARCHAR
        AS record
FROM annual
