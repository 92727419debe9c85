-- uses: reservation_cells
SELECT venue_id, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    100 * null_count / row_count AS null_pct, count(DISTINCT value) + (null_count > 0)::int AS distinct_values,
    count(DISTINCT value) <= 1 AS is_constant, 10 * null_count > 7 * row_count AS drop_suggested
FROM reservation_cells
GROUP BY venue_id, column_name
