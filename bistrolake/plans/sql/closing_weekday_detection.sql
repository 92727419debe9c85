SELECT *, avg(rows_per_day) OVER (PARTITION BY venue_id) AS venue_level,
    round(rows_per_day / venue_level, 9) < 0.1 AS is_closing_day
FROM (
    SELECT venue_id, (isodow(ticket_date) - 1)::int AS weekday, count(DISTINCT ticket_date) AS active_days,
        count(*) / count(DISTINCT ticket_date) AS rows_per_day
    FROM tickets
    GROUP BY ALL
)
