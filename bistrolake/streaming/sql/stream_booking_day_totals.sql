-- uses: booking_store_upsert
SELECT venue_id, booking_date, count(*) AS bookings, sum(people)::bigint AS guests,
    count(*) FILTER (status = 'pendiente') AS pending_bookings
FROM booking_store_upsert
WHERE status <> 'cancelada'
GROUP BY ALL
