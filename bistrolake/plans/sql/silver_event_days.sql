-- uses: event_occurrences
SELECT venue_id, event_date, count(*) OVER day AS event_count, list(title ORDER BY entry_id) OVER day AS all_titles,
    entry_id, title, category, coalesce(intensity, 0) AS event_intensity,
    CASE event_intensity
        WHEN -2 THEN 'Impacto negativo alto' WHEN -1 THEN 'Impacto negativo bajo' WHEN 0 THEN 'Ambiguo / mixto'
        WHEN 1 THEN 'Intensidad baja' WHEN 2 THEN 'Intensidad media' WHEN 3 THEN 'Intensidad alta'
        ELSE 'Sin evento'
    END AS event_level
FROM event_occurrences
WINDOW day AS (PARTITION BY venue_id, event_date)
QUALIFY row_number() OVER (PARTITION BY venue_id, event_date ORDER BY abs(event_intensity) DESC, entry_id) = 1
