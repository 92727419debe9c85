-- uses: noshow_feature_table
SELECT venue_id, factor, coalesce(value, '(missing)') AS bucket, count(*) AS bookings,
    count(*) FILTER (is_no_show) AS no_shows, 100 * avg(is_no_show::int) AS no_show_pct,
    count(*) < 100 AS is_small_sample
FROM (
    SELECT venue_id, is_no_show, origin, shift, dining_zone,
        year(reservation_date) || 'Q' || quarter(reservation_date) AS quarter,
        (isodow(reservation_date) - 1)::varchar AS weekday, floor(hour_of_day)::int::varchar AS hour
    FROM noshow_feature_table
) UNPIVOT INCLUDE NULLS (value FOR factor IN (COLUMNS(* EXCLUDE (venue_id, is_no_show))))
GROUP BY ALL
