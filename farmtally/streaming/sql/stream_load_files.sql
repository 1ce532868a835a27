SELECT file_id, commodity, coalesce(accepted, 0) AS accepted_lines, coalesce(rejected, 0) AS rejected_lines,
    coalesce(withheld, 0) AS withheld_lines, total
FROM production_files
LEFT JOIN (SELECT file_id, count(reason) AS rejected FROM checked_lines GROUP BY ALL) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS accepted, count(*) FILTER (is_suppressed) AS withheld, sum(amount)::BIGINT AS total
    FROM file_facts
    GROUP BY ALL
) USING (file_id)
