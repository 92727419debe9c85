-- uses: event_occurrences
WITH known AS (
    SELECT venue_id, min(start_date) AS known_from, max(coalesce(end_date, start_date)) AS known_to
    FROM local_calendar
    WHERE kind = 'event' AND category IS DISTINCT FROM 'evento_deportivo_tv' AND proximity IS DISTINCT FROM 'baja'
    GROUP BY ALL
)
SELECT venue_id, event_date, coalesce(event_date BETWEEN known_from AND known_to, false) AS is_covered,
    entry_id, title, category, intensity, expected_impact, demand_direction
FROM (SELECT DISTINCT venue_id, reservation_date AS event_date FROM reservations WHERE reservation_date IS NOT NULL)
LEFT JOIN known USING (venue_id)
LEFT JOIN event_occurrences USING (venue_id, event_date)
