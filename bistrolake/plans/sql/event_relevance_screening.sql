SELECT entry_id, venue_id, start_date, title,
    list_filter([
        CASE WHEN category = 'evento_deportivo_tv' THEN 'category' END,
        CASE WHEN title IN ('Feria de Rosona', 'Feria de Lumin', 'Mercado de Druar', 'Noches de música de Baleda')
            THEN 'title' END,
        CASE WHEN proximity = 'baja' THEN 'proximity' END
    ], lambda name: name IS NOT NULL) AS excluded_by,
    len(excluded_by) = 0 AS is_kept, coalesce(end_date < start_date, false) AS is_reversed
FROM local_calendar
WHERE kind = 'event'
