SELECT commodity, year,
    coalesce(sum(site_total) FILTER (earlier IS NULL), 0)::BIGINT AS from_new,
    coalesce(-sum(earlier) FILTER (site_total IS NULL), 0)::BIGINT AS from_stopped,
    coalesce(sum(site_total - earlier) FILTER (site_total > earlier), 0)::BIGINT AS from_growth,
    coalesce(sum(site_total - earlier) FILTER (site_total < earlier), 0)::BIGINT AS from_decline,
    from_new + from_stopped + from_growth + from_decline AS total_change
FROM site_totals
FULL JOIN (SELECT commodity, site_id, year + 1 AS year, site_total AS earlier FROM site_totals)
    USING (commodity, site_id, year)
GROUP BY commodity, year
HAVING count(site_total) > 0 AND count(earlier) > 0
