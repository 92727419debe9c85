-- One row per reservation and column, with the value as text.
FROM (SELECT row_id, venue_id, COLUMNS(* EXCLUDE (row_id, venue_id))::varchar FROM reservations)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, venue_id))))
