-- uses: reservation_cells
WITH gaps AS (
    SELECT row_id, column_name, (value IS NULL)::int AS is_null
    FROM reservation_cells
    QUALIFY count(DISTINCT is_null) OVER (PARTITION BY column_name) = 2
)
SELECT a.column_name AS column_a, b.column_name AS column_b, sum(a.is_null * b.is_null)::bigint AS both_null,
    corr(a.is_null, b.is_null) AS null_correlation
FROM gaps a JOIN gaps b ON a.row_id = b.row_id AND a.column_name < b.column_name
GROUP BY ALL
