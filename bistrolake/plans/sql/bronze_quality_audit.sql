WITH loaded (table_name, venue_id, day, fields) AS (
    SELECT 'tickets', venue_id, ticket_date, to_json(t) FROM tickets t
    UNION ALL SELECT 'article_sales', venue_id, report_start, to_json(t) FROM article_sales t
    UNION ALL SELECT 'reservations', venue_id, reservation_date, to_json(t)
    FROM (SELECT * EXCLUDE (row_id) FROM reservations) t
    UNION ALL SELECT 'weather_days', venue_id, weather_date, to_json(t) FROM weather_days t
    UNION ALL SELECT 'local_calendar', venue_id, start_date, to_json(t)
    FROM (SELECT * EXCLUDE (entry_id) FROM local_calendar) t
), nulls AS (
    SELECT table_name, venue_id, max(null_pct) AS max_null_pct
    FROM (
        SELECT table_name, venue_id, name, 100 * avg((kind = 'NULL')::int) AS null_pct
        FROM (
            SELECT table_name, venue_id, unnest(json_keys(fields)) AS name, unnest(json_type(fields, '$.*')) AS kind
            FROM loaded
        )
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT table_name, venue_id, count(*) AS row_count, count(*) - count(DISTINCT fields) AS duplicate_rows, max_null_pct,
    min(day) AS first_date, max(day) AS last_date
FROM loaded JOIN nulls USING (table_name, venue_id)
GROUP BY ALL
