-- uses: silver_review_aspects
WITH months AS (
    SELECT venue_id, date_trunc('month', review_date)::date AS month_start, count(*) AS review_count,
        if(abs(avg(score)) <= 1e-8, 0, avg(score)) AS month_score
    FROM (SELECT venue_id, review_id, review_date, avg(aspect_score) AS score FROM silver_review_aspects GROUP BY ALL)
    WHERE review_date IS NOT NULL
    GROUP BY ALL
), latest AS (
    SELECT *, list_stddev_samp(scores[:-2]) AS deviation,
        if(len(scores) >= 4 AND deviation >= 1e-9, (scores[-1] - list_avg(scores[:-2])) / deviation, NULL) AS z_score,
        CASE
            WHEN len(scores) < 4 THEN 'too_short' WHEN z_score IS NULL THEN 'no_variability'
            WHEN z_score < -1.5 THEN 'alert' ELSE 'ok'
        END AS verdict
    FROM (
        SELECT venue_id, max(month_start) AS month_start, list(month_score ORDER BY month_start) AS scores
        FROM months GROUP BY ALL
    )
)
SELECT months.*, avg(month_score) OVER (PARTITION BY venue_id ORDER BY month_start ROWS 2 PRECEDING) AS trailing_mean,
    z_score, verdict
FROM months LEFT JOIN latest USING (venue_id, month_start)
