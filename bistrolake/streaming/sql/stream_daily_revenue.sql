SELECT venue_id, ticket_date AS service_date, sum(document_total) AS revenue,
    count(DISTINCT document_id) AS ticket_count, revenue / ticket_count AS ticket_avg, max(document_total) AS ticket_max
FROM tickets
GROUP BY venue_id, ticket_date
