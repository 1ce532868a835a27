SELECT commodity, file_name, sha256(csv_text) AS sha256, count(*) AS deliveries,
    first(file_id ORDER BY received_at, file_id) AS first_file_id,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM production_files
GROUP BY commodity, file_name, csv_text
HAVING count(*) > 1
