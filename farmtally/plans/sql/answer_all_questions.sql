SELECT 'milk_year_total' AS question, NULL::VARCHAR AS label, total::DOUBLE AS number, NULL::VARCHAR AS flags
FROM milk_year_total
UNION ALL SELECT 'coffee_year_total', NULL, total, NULL FROM coffee_year_total
UNION ALL SELECT 'honey_year_average', NULL, average, NULL FROM honey_year_average
UNION ALL SELECT 'find_state', state, state_ansi, NULL FROM find_state
UNION ALL SELECT 'yogurt_year_peak', NULL, peak, NULL FROM yogurt_year_peak
UNION ALL SELECT 'milk_honey_presence', state, NULL, milk_prod || ',' || honey_prod FROM milk_honey_presence
UNION ALL SELECT 'yogurt_in_cheese_states', NULL, total, NULL FROM yogurt_in_cheese_states
UNION ALL SELECT 'yogurt_in_next_year_cheese_states', NULL, total, NULL FROM yogurt_in_next_year_cheese_states
UNION ALL SELECT 'coffee_yearly_series', year::VARCHAR, production, NULL FROM coffee_yearly_series
UNION ALL SELECT 'coffee_average_in_honey_years', NULL, average, NULL FROM coffee_average_in_honey_years
UNION ALL SELECT 'cheese_states_above_threshold', state, NULL, NULL FROM cheese_states_above_threshold
UNION ALL SELECT 'cheese_april_reporting_states', state, total, NULL FROM cheese_april_reporting_states
UNION ALL SELECT 'cheese_april_zero_filled', state, cheese_production, NULL FROM cheese_april_zero_filled
UNION ALL SELECT 'states_missing_milk', state, NULL, NULL FROM states_missing_milk
