-- uses: receipt_text_lines
WITH texts AS (
    SELECT receipt_id, string_agg(line_text, chr(10) ORDER BY line_no) AS text,
        arg_min(line_text, line_no) FILTER (line_no <= 15 AND regexp_matches(line_text, '(?i)RESTAURANTE|S\.L|SL'))
            AS business_name
    FROM receipt_text_lines
    GROUP BY ALL
)
SELECT receipt_id, venue_id,
    coalesce(
        regexp_extract_all(text, '(?i)Fra\.?\s*Sim\.?[:\s]+([A-Z0-9]+TM[A-Z0-9]+)', 1)[1],
        regexp_extract_all(text, '(?i)Factura[:\s]+([A-Z0-9]+TM[A-Z0-9]+)', 1)[1],
        regexp_extract_all(text, '(?i)\b[A-Z0-9]{4,}TM[A-Z0-9]{4,}\b')[1],
        regexp_replace(pdf_name, '\.[^.]*$', '')) AS ticket_id,
    regexp_extract_all(text, '(?i)Mesa[:\s]+(\d+)', 1)[1] AS table_no,
    regexp_extract_all(upper(text), '\b[ABCDEFGHJNPQRSUVW]\d{7,8}\b')[1] AS tax_id,
    replace(regexp_extract_all(text, '\b\d{3}\s?\d{3}\s?\d{3}\b')[1], chr(10), ' ') AS phone,
    try_strptime(regexp_extract(text, '\b\d{2}/\d{2}/\d{4}\b'), '%d/%m/%Y')::date AS receipt_date,
    regexp_extract_all(text, '\b\d{2}:\d{2}\b')[1] AS receipt_time, business_name
FROM receipt_pdfs LEFT JOIN texts USING (receipt_id)
WHERE words IS NOT NULL
