-- uses: bronze_receipt_headers, silver_receipts
WITH compared AS (
    SELECT h.*, total, t.ticket_date, abs(round(100 * total) - round(100 * t.document_total)) <= 5 AS is_close
    FROM bronze_receipt_headers h
    JOIN silver_receipts USING (receipt_id)
    LEFT JOIN tickets t ON t.venue_id = h.venue_id AND t.document_id = h.ticket_id
)
SELECT receipt_id, venue_id, ticket_id, total AS receipt_total, count(ticket_date) AS ticket_rows,
    CASE
        WHEN ticket_rows = 0 THEN 'unknown_document'
        WHEN total IS NULL THEN 'no_total'
        WHEN NOT bool_or(is_close) THEN 'amount_differs'
        WHEN count(*) FILTER (is_close AND ticket_date = receipt_date) = 0 THEN 'date_differs'
        ELSE 'matched'
    END AS outcome
FROM compared
GROUP BY receipt_id, venue_id, ticket_id, total
