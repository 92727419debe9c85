-- uses: reservation_cells
SELECT venue_id, column_name, coalesce(nullif(trim(value, ' '), ''), '(missing)') AS category, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY venue_id, column_name) AS share_pct,
    (row_number() OVER (PARTITION BY venue_id, column_name ORDER BY count(*) DESC, category))::int AS frequency_rank
FROM reservation_cells
WHERE column_name IN ('status', 'shift', 'origin', 'referrer', 'reservation_type', 'dining_zone')
GROUP BY venue_id, column_name, category
