SELECT commodity, date_trunc('week', received_at)::DATE AS week_start, count(*) AS report_count,
    count(*) - count(state_ansi) AS without_code,
    count(*) - count(figure) AS without_figure,
    count(*) FILTER ((year(received_at) - year) * 12 + month(received_at) - month >= 3) AS late_reports
FROM facts
GROUP BY ALL
