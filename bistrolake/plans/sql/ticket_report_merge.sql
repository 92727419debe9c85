-- uses: bronze_tickets
WITH stored AS (
    SELECT DISTINCT ON (venue_id, document_id) venue_id, document_id, ticket_date, document_total, receipt_count
    FROM tickets
    ORDER BY report_generated_on DESC NULLS LAST, ticket_date DESC, document_total DESC, receipt_count DESC
), incoming AS (
    SELECT DISTINCT ON (venue_id, document_id) venue_id, document_id, ticket_date, document_total, receipt_count
    FROM bronze_tickets
    ORDER BY source_file DESC, row_no DESC
)
SELECT *, 'inserted' AS merge_action FROM incoming ANTI JOIN stored USING (venue_id, document_id)
UNION ALL SELECT *, 'replaced' FROM incoming SEMI JOIN stored USING (venue_id, document_id)
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN incoming USING (venue_id, document_id)
