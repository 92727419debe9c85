WITH spellings AS (
    SELECT venue_id, origin, first(origin) OVER (
        PARTITION BY venue_id, regexp_replace(lower(origin), '[^\p{L}\p{N}]', '', 'g') ORDER BY count(*) DESC, origin
    ) AS usual
    FROM reservations
    GROUP BY venue_id, origin
)
SELECT row_id, venue_id, reservation_date, usual AS origin, usual IS DISTINCT FROM r.origin AS origin_changed,
    coalesce(created_datetime > reservation_datetime, false) AS possible_walk_in
FROM reservations r
LEFT JOIN spellings USING (venue_id, origin)
LEFT JOIN (SELECT venue_id, max(ticket_date) AS last_ticket FROM tickets GROUP BY ALL) USING (venue_id)
WHERE coalesce(reservation_date <= last_ticket, true)
