SELECT avg(amount) AS average, max(year) AS year FROM facts WHERE commodity = 'Honey' AND year = 2022
