SELECT commodity, state_ansi, year, count(figure) AS published, count(*) FILTER (is_suppressed) AS withheld,
    avg(amount) AS average_as_zero, avg(figure) AS average_left_out
FROM facts
GROUP BY ALL
