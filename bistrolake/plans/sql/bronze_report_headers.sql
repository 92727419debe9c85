-- uses: workbook_cells, bronze_workbook_load
WITH cells AS (
    SELECT *,
        try_strptime(regexp_extract(cell, '\d{2}/\d{2}/\d{4}'), '%d/%m/%Y')::date AS day,
        nullif(trim(regexp_extract(cell, ':(.*)', 1, 's')), '') AS text
    FROM workbook_cells
)
SELECT venue_id, source_file,
    last(day ORDER BY row_no, place) FILTER (folded LIKE 'fecha inicial%') AS report_start,
    last(day ORDER BY row_no, place) FILTER (folded LIKE 'fecha final%') AS report_end,
    last(day ORDER BY row_no, place) FILTER (folded LIKE 'fecha:%' OR folded LIKE 'fecha :%') AS report_generated_on,
    last(text ORDER BY row_no, place) FILTER (folded LIKE 'terminal inicial%') AS terminal_start,
    last(text ORDER BY row_no, place) FILTER (folded LIKE 'terminal final%') AS terminal_end,
    last(text ORDER BY row_no, place) FILTER (folded LIKE 'turno%') AS turn
FROM bronze_workbook_load JOIN cells USING (venue_id, source_file)
WHERE dataset IN ('article_sales', 'tickets', 'tips')
GROUP BY ALL
