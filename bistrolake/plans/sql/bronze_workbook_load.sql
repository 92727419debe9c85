-- uses: workbook_cells
WITH workbooks AS (
    SELECT venue_id, source_file, count(*) AS row_count
    FROM sheet_rows
    WHERE (source_file ILIKE '%.xls' OR source_file ILIKE '%.xlsx') AND NOT starts_with(source_file, '~$')
    GROUP BY ALL
), evidence AS (
    SELECT venue_id, source_file, list(folded) AS opening, list(header) FILTER (row_no = 0) AS headers
    FROM workbook_cells
    WHERE row_no < 30
    GROUP BY ALL
)
SELECT venue_id, source_file,
    CASE
        WHEN list_contains(opening, 'articulos x departamentos venta') THEN 'article_sales'
        WHEN list_contains(opening, 'documentos con emision de comprobante') THEN 'tickets'
        WHEN list_contains(opening, 'resumen propinas') THEN 'tips'
        WHEN list_has_all(headers, ['fecha', 'hora', 'estado', 'turno', 'personas']) THEN 'reservations'
        WHEN list_has_all(headers, ['articulo', 'descripcion', 'descripcion_abreviada', 'cod_departamento_venta'])
            THEN 'articles'
        WHEN list_has_all(headers, ['codigo', 'descripcion', 'descripcion_abreviada']) THEN 'departments'
        WHEN list_sort(list_distinct(headers)) = ['articulo', 'descripcion'] THEN 'menu'
        ELSE 'unrecognized'
    END AS dataset,
    row_count
FROM workbooks LEFT JOIN evidence USING (venue_id, source_file)
