-- uses: workbook_rows
WITH entries AS (
    SELECT *, [try_cast(regexp_extract(trim(cell), '^([+-]?\d+)(\.0*)?$', 1) AS bigint) FOR cell IN cells] AS number
    FROM workbook_rows
    WHERE dataset IN ('articles', 'departments', 'menu') AND row_no > 0
)
SELECT venue_id, source_file, row_no, dataset,
    number[place[if(dataset = 'departments', 'codigo', 'articulo')]] AS code,
    trim(cells[place['descripcion']]) AS entry_name, trim(cells[place['descripcion_abreviada']]) AS short_name,
    number[place['cod_departamento_venta']] AS department_code
FROM entries
WHERE code IS NOT NULL AND entry_name IS NOT NULL
