-- uses: silver_review_aspects
WITH dishes AS (
    SELECT *, aspect_label = 'Negativo' AS is_complaint,
        list(entity_name) FILTER (entity_type = 'attribute') OVER (PARTITION BY review_id) AS attributes,
        count(*) FILTER (entity_type = 'dish') OVER (PARTITION BY venue_id) AS venue_rows
    FROM silver_review_aspects
    QUALIFY entity_type = 'dish'
)
SELECT venue_id, entity_name AS dish, count(*) FILTER (is_complaint) AS complaints,
    count(*) FILTER (is_complaint AND 'Precio' IN attributes) AS price_complaints,
    count(*) FILTER (is_complaint AND 'Ración/Tamaño' IN attributes) AS portion_complaints,
    price_complaints / complaints AS price_ratio, portion_complaints / complaints AS portion_ratio,
    if(abs(avg(aspect_score)) <= 1e-8, 0, avg(aspect_score)) AS mean_score,
    avg(greatest(aspect_score, 0)) AS fixed_mean_score, -sum(least(aspect_score, 0)) / max(venue_rows) AS menu_gain
FROM dishes
GROUP BY venue_id, entity_name
HAVING complaints > 0
