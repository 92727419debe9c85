-- uses: report_rows, bronze_report_headers
WITH lines AS (
    SELECT venue_id, source_file, row_no, trunc(number[1])::bigint AS code, text[3] AS description,
        number[5] AS units, number[7] AS amount
    FROM report_rows
    WHERE dataset = 'article_sales' AND number[1] IS NOT NULL AND text[3] <> ''
), departments AS (
    SELECT * FROM lines WHERE units IS NULL AND amount IS NULL
)
SELECT a.venue_id, a.source_file, a.row_no, d.code AS department_code, d.description AS department_name,
    a.code AS article_code, a.description AS article_name, a.units, a.amount, h.report_start, h.report_end,
    regexp_full_match(lower(strip_accents(a.source_file)), '[^a-z0-9]*total[^a-z0-9]+articulos[^a-z0-9]*\.xlsx?')
        AS is_summary
FROM lines a
JOIN bronze_report_headers h ON (h.venue_id, h.source_file) = (a.venue_id, a.source_file)
ASOF LEFT JOIN departments d ON d.venue_id = a.venue_id AND d.source_file = a.source_file AND a.row_no > d.row_no
WHERE a.units IS NOT NULL AND a.amount IS NOT NULL
