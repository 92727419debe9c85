WITH spans (venue_id, source_name, first_day, last_day) AS (
    SELECT venue_id, 'weather_days', weather_date, weather_date FROM weather_days
    UNION SELECT venue_id, 'reservations', reservation_date, reservation_date FROM reservations
    UNION SELECT venue_id, 'article_sales', report_start, report_end FROM article_sales WHERE report_start <= report_end
), days AS (
    SELECT venue_id, source_name, ticket_date, min(first_day) AS first_day, max(last_day) AS last_day,
        count(*) FILTER (ticket_date BETWEEN first_day AND last_day) = 0 AS is_uncovered
    FROM (
        SELECT DISTINCT venue_id, ticket_date, unnest(['weather_days', 'reservations', 'article_sales']) AS source_name
        FROM tickets
    )
    LEFT JOIN spans USING (venue_id, source_name)
    GROUP BY ALL
)
SELECT venue_id, source_name, min(first_day) AS first_covered, max(last_day) AS last_covered, count(*) AS service_days,
    count(*) FILTER (is_uncovered) AS uncovered_days, min(ticket_date) FILTER (is_uncovered) AS first_uncovered,
    max(ticket_date) FILTER (is_uncovered) AS last_uncovered
FROM days
GROUP BY ALL
