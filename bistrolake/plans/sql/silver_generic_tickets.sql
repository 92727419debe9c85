-- uses: closing_weekday_detection, robust_outlier_audit
SELECT t.venue_id, document_id, ticket_date, document_total, weekday, is_closing_day,
    coalesce(document_total > flag_threshold + 1e-9, false) AS is_amount_outlier
FROM tickets t
JOIN closing_weekday_detection c ON c.venue_id = t.venue_id AND weekday = isodow(ticket_date) - 1
LEFT JOIN robust_outlier_audit o ON o.venue_id = t.venue_id AND measure = 'document_total'
