-- uses: advance_bookings, revenue_feature_table
WITH inputs AS (
    SELECT venue_id, service_date, isodow(service_date) - 1.0::double AS weekday,
        (weekday IN (4, 5))::double AS is_weekend,
        advance_count, advance_guests, lag_7, lag_14, lag_28, cos(2 * pi() * weekday / 7) AS week_cos
    FROM advance_bookings JOIN revenue_feature_table USING (venue_id, service_date)
), drivers AS (
    SELECT venue_id, service_date, driver, round(value, 6) AS driver_value
    FROM inputs UNPIVOT INCLUDE NULLS (value FOR driver IN (COLUMNS(* EXCLUDE (venue_id, service_date))))
)
SELECT d.venue_id, d.service_date, d.driver, d.driver_value,
    100 * sum(if(d.driver = 'weekday', h.driver_value = d.driver_value, h.driver_value < d.driver_value)::int)
        / count(h.driver_value) AS history_pct,
    CASE
        WHEN d.driver = 'weekday' OR history_pct IS NULL THEN NULL
        WHEN history_pct >= 75 THEN 'alto' WHEN history_pct <= 25 THEN 'bajo' ELSE 'tipico'
    END AS driver_level
FROM drivers d JOIN drivers h USING (venue_id, driver)
GROUP BY d.venue_id, d.service_date, d.driver, d.driver_value
