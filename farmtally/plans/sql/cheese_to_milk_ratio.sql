SELECT site_id, year, count(*)::INTEGER AS months,
    sum(milk.figure)::BIGINT AS milk_total, sum(cheese.figure)::BIGINT AS cheese_total,
    CASE WHEN milk_total > 0 THEN cheese_total / milk_total END AS ratio
FROM milk_months AS milk JOIN latest_figures AS cheese USING (site_id, year, month)
WHERE cheese.commodity = 'Cheese'
GROUP BY site_id, year
