-- uses: silver_reservations
SELECT s.venue_id, s.reservation_date,
    count(reference_code) FILTER (status_group = 'completada') AS bookings_completed,
    count(reference_code) FILTER (status_group = 'cancelada') AS bookings_cancelled,
    count(reference_code) FILTER (status_group = 'no_show') AS bookings_no_show,
    count(reference_code) FILTER (status_group = 'liberada') AS bookings_released,
    coalesce(sum(s.people) FILTER (status_group = 'completada'), 0)::bigint AS guests_completed,
    coalesce(sum(s.people) FILTER (status_group = 'cancelada'), 0)::bigint AS guests_cancelled,
    coalesce(sum(s.people) FILTER (status_group = 'no_show'), 0)::bigint AS guests_no_show,
    coalesce(sum(s.people) FILTER (status_group = 'liberada'), 0)::bigint AS guests_released,
    bookings_completed + bookings_cancelled + bookings_no_show AS bookings_total,
    100 * bookings_no_show / nullif(bookings_total, 0) AS no_show_rate,
    100 * bookings_cancelled / nullif(bookings_total, 0) AS cancellation_rate,
    100 * bookings_released / nullif(bookings_total, 0) AS release_rate
FROM silver_reservations s JOIN reservations USING (row_id)
WHERE s.reservation_date IS NOT NULL
GROUP BY s.venue_id, s.reservation_date
