SELECT max(amount) AS peak, year FROM facts WHERE commodity = 'Yogurt' AND year = 2022 GROUP BY ALL
