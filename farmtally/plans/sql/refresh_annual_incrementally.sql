WITH batches AS (
    SELECT least(greatest(year(received_at) - 2021, 0), 3)::INTEGER AS batch_no, state, year, commodity,
        sum(amount) AS added
    FROM facts JOIN state_lookup USING (state_ansi)
    WHERE is_counted
    GROUP BY ALL
)
SELECT batch_no, state, year, commodity,
    (sum(added) OVER so_far)::BIGINT AS total_production,
    CASE WHEN row_number() OVER so_far = 1 THEN 'insert' ELSE 'update' END AS change_kind
FROM batches
WINDOW so_far AS (PARTITION BY state, year, commodity ORDER BY batch_no)
