-- uses: silver_review_aspects
SELECT venue_id, aspect_label,
    (row_number() OVER (PARTITION BY venue_id, aspect_label ORDER BY count(*) DESC, entity_name))::int AS aspect_rank,
    entity_name, count(*) AS mentions, avg(aspect_score) AS mean_score
FROM silver_review_aspects
WHERE aspect_label <> 'Neutro'
GROUP BY venue_id, aspect_label, entity_name
QUALIFY aspect_rank <= 5
