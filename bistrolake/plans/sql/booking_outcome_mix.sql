-- uses: silver_reservations
WITH buckets AS (
    SELECT s.venue_id, status_group AS outcome, unnest(['origin', 'shift', 'weekday', 'hour', 'year']) AS factor,
        coalesce(unnest([
            s.origin, shift, (isodow(reservation_datetime) - 1)::varchar, hour(reservation_datetime)::varchar,
            year(reservation_datetime)::varchar
        ]), '(missing)') AS bucket
    FROM silver_reservations s JOIN reservations USING (row_id)
    WHERE status_group IS NOT NULL
)
SELECT venue_id, factor, bucket, status_group, count(*) FILTER (outcome = status_group) AS row_count,
    avg((outcome = status_group)::int) AS row_share
FROM (SELECT *, unnest(['completada', 'no_show', 'cancelada', 'liberada', 'pendiente']) AS status_group FROM buckets)
GROUP BY ALL
