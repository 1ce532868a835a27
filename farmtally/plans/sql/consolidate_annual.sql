SELECT state, year, commodity, total_production FROM annual
