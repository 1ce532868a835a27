SELECT
    if(count(amount) FILTER (commodity = 'Milk') > 0, 'YES', 'NO') AS milk_prod,
    if(count(amount) FILTER (commodity = 'Honey') > 0, 'YES', 'NO') AS honey_prod,
    state, state_ansi
FROM state_lookup LEFT JOIN (SELECT * FROM facts WHERE year = 2022) USING (state_ansi)
GROUP BY state, state_ansi
