SELECT commodity, site_id, year, period, count(*) AS copies,
    count(DISTINCT [amount]) > 1 AS conflict,
    first(amount ORDER BY received_at DESC, amount DESC NULLS LAST) AS latest_amount,
    (coalesce(sum(amount), 0) - coalesce(latest_amount, 0))::BIGINT AS excess
FROM facts
WHERE site_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
GROUP BY commodity, site_id, year, period
HAVING count(*) > 1
