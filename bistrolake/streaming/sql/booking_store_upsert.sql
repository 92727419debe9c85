WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY changed_at, change_id) AS step,
        try_cast(regexp_extract(booking_date, '^\d{4}-\d{2}-\d{2}$') AS date) AS day
    FROM (SELECT DISTINCT * FROM booking_log)
), accepted AS (
    SELECT *, min(step) FILTER (change_type = 'create' AND people > 0 AND day IS NOT NULL)
        OVER (PARTITION BY booking_id) AS made
    FROM changes
    QUALIFY step = made OR step > made AND (change_type = 'cancel' OR change_type = 'update'
        AND coalesce(booking_date, booking_time, people::varchar, guest_name, status, notes) IS NOT NULL
        AND coalesce(people > 0, true) AND (booking_date IS NULL OR day IS NOT NULL)
        AND coalesce(status IN ('pendiente', 'confirmada', 'cancelada', 'no_show', 'completada'), true))
)
SELECT booking_id, arg_min(venue_id, step) AS venue_id,
    arg_max(day, step) FILTER (change_type <> 'cancel') AS booking_date,
    arg_max(booking_time, step) FILTER (change_type <> 'cancel') AS booking_time,
    arg_max(people, step) FILTER (change_type <> 'cancel') AS people,
    arg_max(guest_name, step) FILTER (change_type <> 'cancel') AS guest_name,
    arg_max(CASE change_type WHEN 'create' THEN 'pendiente' WHEN 'cancel' THEN 'cancelada' ELSE status END, step)
        AS status,
    arg_max(notes, step) FILTER (change_type <> 'cancel') AS notes,
    min(changed_at) AS created_at, max(changed_at) AS updated_at
FROM accepted
GROUP BY booking_id
