SELECT 'contains' AS filter_name, * FROM annual WHERE state ILIKE '%van%' AND year >= 2010
UNION ALL SELECT 'starts', * FROM annual WHERE state ILIKE 'new %' AND lower(commodity) <> 'milk'
UNION ALL SELECT 'ends', * FROM annual
    WHERE (state ILIKE '%orleva' OR state ILIKE '%varrow') AND commodity ILIKE 'honey'
UNION ALL SELECT 'range', * FROM annual WHERE total_production BETWEEN 1_000_000 AND 50_000_000 AND year < 1990
UNION ALL SELECT 'blank', * FROM annual WHERE total_production IS NULL OR year IS NULL
