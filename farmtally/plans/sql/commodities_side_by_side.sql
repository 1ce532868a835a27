SELECT state, year,
    max(total_production) FILTER (commodity = 'Milk') AS milk,
    max(total_production) FILTER (commodity = 'Cheese') AS cheese,
    max(total_production) FILTER (commodity = 'Honey') AS honey,
    max(total_production) FILTER (commodity = 'Coffee') AS coffee,
    max(total_production) FILTER (commodity = 'Yogurt') AS yogurt,
    count(total_production)::INTEGER AS commodity_count
FROM annual
WHERE year IS NOT NULL
GROUP BY state, year
