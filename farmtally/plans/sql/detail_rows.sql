SELECT (row_number() OVER (ORDER BY state, year DESC, commodity))::INTEGER AS position, *
FROM annual SEMI JOIN default_states USING (state)
WHERE commodity IN ('Yogurt', 'Honey') AND year BETWEEN 2000 AND 2023 AND total_production IS NOT NULL
