WITH honey AS (SELECT year, sum(amount) AS harvest FROM facts WHERE commodity = 'Honey' GROUP BY ALL)
SELECT avg(amount) AS average FROM facts JOIN honey USING (year) WHERE commodity = 'Coffee' AND harvest > 1_000_000
