-- The tickets of each venue and day in brief.
SELECT venue_id, ticket_date AS service_date, sum(document_total) AS revenue,
    count(DISTINCT document_id) AS ticket_count, avg(document_total) AS ticket_mean,
    median(document_total) AS ticket_median, stddev_samp(document_total) AS ticket_std,
    revenue / ticket_count AS ticket_avg, (isodow(ticket_date) - 1)::int AS weekday
FROM tickets
GROUP BY venue_id, ticket_date
