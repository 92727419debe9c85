-- uses: partner_records
SELECT file_id, record_no, venue_id, field['ticket_id'] AS ticket_id, day AS invoice_date,
    try_cast(regexp_extract(trim(field['base']), '^[+-]?(\d+\.?\d*|\.\d+)$') AS double) AS base,
    try_cast(regexp_extract(trim(field['total']), '^[+-]?(\d+\.?\d*|\.\d+)$') AS double) AS total,
    CASE
        WHEN field['cuadra_total'] IN ('true', 'True', '1', 'sí', 'si') THEN true
        WHEN field['cuadra_total'] IN ('false', 'False', '0', 'no') THEN false
    END AS is_balanced,
    ticket_id IS NOT NULL AND day IS NOT NULL AND total IS NOT NULL AS is_complete, extra_fields
FROM partner_records
WHERE entity = 'facturas'
