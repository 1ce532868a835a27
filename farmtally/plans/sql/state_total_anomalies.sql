SELECT own.state, own.year, own.commodity, own.total_production, median(near.total_production::DOUBLE) AS usual_total,
    if(own.total_production > usual_total, 'spike', 'dip') AS kind
FROM annual AS own
JOIN annual AS near ON near.state = own.state AND near.commodity = own.commodity AND abs(near.year - own.year) <= 2
GROUP BY own.state, own.year, own.commodity, own.total_production
HAVING count(near.total_production) = 5 AND usual_total > 0
    AND own.total_production NOT BETWEEN usual_total / 2 AND usual_total * 2
