WITH dated AS (
    SELECT *, date_trunc('week', ticket_date)::date AS bucket_start FROM tickets
), weeks AS (
    SELECT venue_id, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 7 DAY))::date AS bucket_start
    FROM dated
    GROUP BY venue_id
)
SELECT venue_id, bucket_start, count(document_id) > 0 AS is_open, coalesce(sum(document_total), 0) AS revenue,
    count(DISTINCT document_id) AS ticket_count, avg(document_total) AS ticket_mean,
    median(document_total) AS ticket_median
FROM weeks LEFT JOIN dated USING (venue_id, bucket_start)
GROUP BY ALL
