-- Sheet rows with their workbook's dataset, and the position of each of its headers.
-- uses: workbook_cells, bronze_workbook_load
WITH headers AS (
    SELECT venue_id, source_file, map(list(header), list(place)) AS place
    FROM (SELECT venue_id, source_file, header, min(place) AS place FROM workbook_cells WHERE row_no = 0 GROUP BY ALL)
    GROUP BY ALL
)
SELECT *
FROM sheet_rows JOIN bronze_workbook_load USING (venue_id, source_file) LEFT JOIN headers USING (venue_id, source_file)
