-- uses: workbook_rows
SELECT venue_id, source_file, row_no,
    try_cast(regexp_extract(trim(cells[place['fecha']]), '^(\d{4}-\d\d-\d\d)([ T][\d:.]+)?$', 1) AS date)
        AS reservation_date,
    reservation_date + try_cast(regexp_extract(trim(cells[place['hora']]), '^\d+:[0-5]\d:[0-5]\d$') AS interval)
        AS reservation_datetime,
    try_cast(regexp_extract(trim(cells[place['fecha_anadida']]), '^(\d{4}-\d\d-\d\d)([ T][\d:.]+)?$', 1) AS date)
        AS created_date,
    created_date + try_cast(regexp_extract(trim(cells[place['hora_anadida']]), '^\d+:[0-5]\d:[0-5]\d$') AS interval)
        AS created_datetime,
    try_cast(regexp_extract(trim(cells[place['personas']]), '^([+-]?\d+)(\.0*)?$', 1) AS bigint) AS people,
    cells[place['estado']] AS status, cells[place['turno']] AS shift, cells[place['origen']] AS origin,
    cells[place['mesa']] AS table_no, cells[place['zona']] AS dining_zone,
    cells[place['codigo_de_referencia']] AS reference_code
FROM workbook_rows
WHERE dataset = 'reservations' AND row_no > 0
