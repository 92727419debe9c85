-- uses: csv_rows
SELECT file_id, record_no, venue_id, kind,
    try_strptime(field[if(kind = 'events', 'fecha_inicio', 'fecha')], '%Y-%m-%d')::date AS start_date,
    try_strptime(field[if(kind = 'events', 'fecha_fin', 'fecha')], '%Y-%m-%d')::date AS end_date,
    field[if(kind = 'events', 'nombre_evento', 'festivo_nombre')] AS title,
    field[if(kind = 'events', 'categoria', 'nivel')] AS category,
    try_cast(if(kind = 'events', regexp_extract(field['intensidad_sugerida'], '^[+-]?\d+$'), NULL) AS int) AS intensity,
    start_date IS NOT NULL AND title IS NOT NULL AS is_complete
FROM csv_rows
WHERE kind IN ('holidays', 'events')
