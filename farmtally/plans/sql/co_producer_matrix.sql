SELECT year, own.commodity, theirs.commodity AS other, count(*) AS shared_states,
    coalesce(sum(own.total_production), 0)::BIGINT AS shared_total,
    coalesce(max(nationwide), 0)::BIGINT AS national_total
FROM (SELECT *, sum(total_production) OVER (PARTITION BY year, commodity) AS nationwide FROM annual) AS own
JOIN annual AS theirs USING (state, year)
WHERE own.commodity <> theirs.commodity
GROUP BY ALL
