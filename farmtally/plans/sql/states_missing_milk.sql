SELECT state
FROM state_lookup AS known
WHERE NOT EXISTS (
    SELECT * FROM facts
    WHERE commodity = 'Milk' AND year = 2023 AND coalesce(facts.state_ansi = known.state_ansi, true)
)
