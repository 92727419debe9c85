-- One row per relevant event and day that it covers.
SELECT *, unnest(generate_series(start_date, coalesce(end_date, start_date), INTERVAL 1 DAY))::date AS event_date
FROM local_calendar
WHERE kind = 'event' AND category IS DISTINCT FROM 'evento_deportivo_tv' AND proximity IS DISTINCT FROM 'baja'
