-- uses: silver_review_aspects
WITH labelled AS (
    SELECT sentiment AS source_label, round(avg(aspect_score), 8) AS score,
        CASE WHEN score > 0.1 THEN 'Positivo' WHEN score < -0.1 THEN 'Negativo' ELSE 'Neutro' END AS label
    FROM silver_review_aspects JOIN reviews USING (review_id)
    WHERE sentiment IS NOT NULL
    GROUP BY review_id, sentiment
)
SELECT source_label, computed_label, count(*) FILTER (label = computed_label) AS review_count,
    avg((label = computed_label)::int) AS row_share
FROM (SELECT *, unnest(['Positivo', 'Neutro', 'Negativo']) AS computed_label FROM labelled)
GROUP BY ALL
