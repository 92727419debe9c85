WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY changed_at, change_id) AS step,
        try_cast(regexp_extract(booking_date, '^\d{4}-\d{2}-\d{2}$') AS date) AS day
    FROM (SELECT DISTINCT * FROM booking_log)
), placed AS (
    SELECT *, coalesce(step > min(step) FILTER (change_type = 'create' AND people > 0 AND day IS NOT NULL)
        OVER (PARTITION BY booking_id), false) AS booking_exists
    FROM changes
)
SELECT change_id, booking_id, venue_id, changed_at, change_type,
    CASE change_type
        WHEN 'create' THEN CASE
            WHEN booking_exists THEN 'duplicate_create'
            WHEN coalesce(people, 0) <= 0 THEN 'invalid_people'
            WHEN day IS NULL THEN 'invalid_date'
        END
        WHEN 'update' THEN CASE
            WHEN coalesce(booking_date, booking_time, people::varchar, guest_name, status, notes) IS NULL THEN 'no_fields'
            WHEN status NOT IN ('pendiente', 'confirmada', 'cancelada', 'no_show', 'completada') THEN 'invalid_status'
            WHEN people <= 0 THEN 'invalid_people'
            WHEN booking_date IS NOT NULL AND day IS NULL THEN 'invalid_date'
            WHEN NOT booking_exists THEN 'unknown_booking'
        END
        WHEN 'cancel' THEN CASE WHEN NOT booking_exists THEN 'unknown_booking' END
        ELSE 'unknown_type'
    END AS reason
FROM placed
WHERE reason IS NOT NULL
