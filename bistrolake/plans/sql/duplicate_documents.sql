SELECT venue_id, document_id, count(*) AS row_count, count(DISTINCT tickets) AS distinct_rows,
    count(DISTINCT source_file) AS source_files, min(document_total) AS min_total, max(document_total) AS max_total,
    count(DISTINCT (document_total, ticket_date)) > 1 AS is_conflicting
FROM tickets
GROUP BY ALL
HAVING count(*) > 1
