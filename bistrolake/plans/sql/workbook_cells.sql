-- Every non-null cell of a workbook, as written, folded and as a header name.
SELECT *, trim(regexp_replace(folded, '[^a-z0-9]+', '_', 'g'), '_') AS header
FROM (
    SELECT *, trim(regexp_replace(lower(strip_accents(cell)), '[\s\p{Z}]+', ' ', 'g')) AS folded
    FROM (
        SELECT venue_id, source_file, row_no, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell
        FROM sheet_rows
    )
    WHERE cell IS NOT NULL
)
