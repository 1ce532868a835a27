WITH labels AS (
    SELECT unnest(string_split(
        'YEAR,JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC,JAN THRU MAR,APR THRU JUN,JUL THRU SEP,OCT THRU DEC', ','
    )) AS meant
),
beside_others AS (
    SELECT *, count_if(is_counted) OVER (
        PARTITION BY commodity, site_id, year, if(site_id IS NULL, state_ansi, NULL)
    ) AS counted_in_year
    FROM facts
)
SELECT commodity, period, count(*) AS reports, coalesce(sum(amount), 0)::BIGINT AS total, meant,
    count(*) FILTER (commodity IN ('Milk', 'Cheese') AND meant = 'YEAR' AND counted_in_year > 1) AS counted_twice
FROM beside_others LEFT JOIN labels ON meant = upper(trim(period, ' '))
WHERE period IS NOT NULL AND period IS DISTINCT FROM meant
GROUP BY ALL
