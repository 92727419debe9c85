-- uses: daily_sales
WITH smoothed AS (
    SELECT *, service_date AS calendar_date, if(count(*) OVER week = 7, avg(revenue) OVER week, NULL) AS centered_mean_7
    FROM daily_sales
    WINDOW week AS (PARTITION BY venue_id ORDER BY service_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), calendar AS (
    SELECT venue_id, unnest(generate_series(min(ticket_date), max(ticket_date), INTERVAL 1 DAY))::date AS calendar_date
    FROM tickets
    GROUP BY venue_id
)
SELECT venue_id, calendar_date, service_date IS NOT NULL AS is_open, coalesce(revenue, 0) AS revenue,
    coalesce(ticket_count, 0) AS ticket_count, ticket_mean, centered_mean_7
FROM calendar LEFT JOIN smoothed USING (venue_id, calendar_date)
