WITH ranked AS (
    SELECT venue_id, article_code, units, cents / 100 AS amount, (row_number() OVER best_first)::int AS sales_rank,
        100 * cents / sum(cents) OVER venue AS share_pct,
        100 * sum(cents) OVER best_first / sum(cents) OVER venue AS cumulative_pct
    FROM (
        SELECT venue_id, article_code, sum(units) AS units, sum(round(100 * amount)) AS cents
        FROM article_sales GROUP BY ALL
    )
    WINDOW venue AS (PARTITION BY venue_id), best_first AS (PARTITION BY venue_id ORDER BY cents DESC, article_code)
    QUALIFY sum(cents) OVER venue > 0
)
SELECT *, sales_rank <= 1 + count(*) FILTER (cumulative_pct <= 80) OVER (PARTITION BY venue_id) AS in_top_80,
    sales_rank <= 1 + count(*) FILTER (cumulative_pct <= 95) OVER (PARTITION BY venue_id) AS in_top_95
FROM ranked
