SELECT *, 100 * units / nullif(sum(units) OVER venue, 0) AS units_pct,
    100 * amount / nullif(sum(amount) OVER venue, 0) AS amount_pct,
    (row_number() OVER (PARTITION BY venue_id ORDER BY units DESC, department_name))::int AS units_rank
FROM (
    SELECT venue_id, department_name, count(DISTINCT article_code) AS article_count, sum(units) AS units,
        sum(round(100 * amount)) / 100 AS amount
    FROM article_sales
    WHERE department_name IS NOT NULL
    GROUP BY ALL
)
WINDOW venue AS (PARTITION BY venue_id)
