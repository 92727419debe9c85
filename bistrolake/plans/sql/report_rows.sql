-- Sheet rows with each cell trimmed, and as a number where it is one.
-- uses: workbook_rows
SELECT venue_id, source_file, row_no, dataset,
    [trim(cell) FOR cell IN cells] AS text,
    [try_cast(regexp_extract(trim(cell), '^[+-]?(\d+\.?\d*|\.\d+)$') AS double) FOR cell IN cells] AS number
FROM workbook_rows
