-- uses: folded_reviews, silver_reviews, review_entity_mentions, review_clause_sentiment
WITH lexical AS (
    SELECT review_id, entity_type, entity_name, lower(strip_accents(entity_name)) AS name,
        coalesce(
            avg(score) FILTER (contains(
                regexp_replace(lower(strip_accents(clause_text)), '[\s\p{Z}]+', ' ', 'g'),
                left(lower(strip_accents(entity_name)), 20))),
            avg(score), 0) AS lexical
    FROM review_entity_mentions LEFT JOIN review_clause_sentiment USING (review_id)
    GROUP BY ALL
)
SELECT review_id, entity_type, entity_name, s.venue_id, review_date,
    round(0.7 * lexical + 0.3 * CASE
        WHEN contains(folded_negative_aspects, name) THEN -0.5 WHEN contains(folded_positive_aspects, name) THEN 0.5
        WHEN sentiment = 'Positivo' THEN 0.3 WHEN sentiment = 'Negativo' THEN -0.3 ELSE 0 END, 9) AS aspect_score,
    CASE WHEN aspect_score > 0.1 THEN 'Positivo' WHEN aspect_score < -0.1 THEN 'Negativo' ELSE 'Neutro' END
        AS aspect_label
FROM lexical JOIN folded_reviews USING (review_id) JOIN silver_reviews s USING (review_id)
