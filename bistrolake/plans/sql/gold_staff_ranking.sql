-- uses: silver_review_aspects
SELECT venue_id, entity_name AS staff_member, count(*) AS mentions,
    if(abs(avg(aspect_score)) <= 1e-8, 0, avg(aspect_score)) AS mean_score,
    avg((aspect_label = 'Positivo')::int) AS positive_share,
    (row_number() OVER (PARTITION BY venue_id ORDER BY count(*) DESC, entity_name))::int AS mention_rank
FROM silver_review_aspects
WHERE entity_type = 'staff'
GROUP BY venue_id, entity_name
