-- uses: booking_store_upsert
SELECT booking_id, venue_id, booking_date,
    row_number() OVER (booked_day ORDER BY booking_time NULLS FIRST, booking_id) AS sheet_position,
    booking_time, people, guest_name, status, notes,
    count(*) OVER booked_day AS day_bookings, (sum(people) OVER booked_day)::bigint AS day_guests
FROM booking_store_upsert
WHERE status <> 'cancelada'
WINDOW booked_day AS (PARTITION BY venue_id, booking_date)
