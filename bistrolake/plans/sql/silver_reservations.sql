SELECT row_id, venue_id, reservation_date, people, if(origin = 'app-movil', 'appmovil', origin) AS origin,
    CASE
        WHEN status IN ('Sentada', 'Llegada', 'Cuenta solicitada', 'Confirmada', 'Reconfirmada') THEN 'completada'
        WHEN status = 'No show' THEN 'no_show'
        WHEN status IN ('Cancelado por el cliente', 'Cancelado por el restaurante') THEN 'cancelada'
        WHEN status = 'Liberada' THEN 'liberada'
        WHEN status IN ('Pendiente', 'A revisar') THEN 'pendiente'
    END AS status_group,
    coalesce(origin = 'walk in', false) AS is_walk_in, coalesce(people > 20, false) AS is_large_party,
    coalesce(regexp_matches(table_no, '[-:]'), false) AS is_table_corrupt,
    if(is_walk_in AND lead < -2, NULL, lead) AS lead_hours
FROM (SELECT *, (epoch_us(reservation_datetime) - epoch_us(created_datetime)) / 3.6e9 AS lead FROM reservations)
WHERE reservation_datetime <= TIMESTAMP '2026-07-09 00:00:00'
