SELECT state FROM cheese_april_reporting_states WHERE total > 100_000_000
