SELECT venue_id, document_id, ticket_date, document_total, (isodow(ticket_date) - 1)::int AS weekday,
    weekday = 0 AS is_closing_day,
    document_total > quantile_cont(document_total, 0.999::double) OVER (PARTITION BY venue_id) + 1e-9
        AS is_amount_outlier
FROM tickets
