-- uses: silver_review_aspects, bronze_catalogue
WITH dishes AS (
    SELECT venue_id, entity_name AS dish, count(*) AS mentions,
        if(abs(avg(aspect_score)) <= 1e-8, 0, avg(aspect_score)) AS mean_score,
        avg((aspect_label = 'Negativo')::int) AS negative_share,
        mentions >= median(mentions) OVER venue AS popular, mean_score >= median(mean_score) OVER venue - 1e-8 AS liked,
        [word FOR word IN string_split(lower(strip_accents(entity_name)), ' ') IF length(word) > 3] AS words
    FROM silver_review_aspects
    WHERE entity_type = 'dish'
    GROUP BY venue_id, entity_name
    HAVING count(*) >= 3
    WINDOW venue AS (PARTITION BY venue_id)
), menu AS (
    SELECT venue_id, lower(strip_accents(entry_name)) AS entry FROM bronze_catalogue WHERE dataset = 'menu'
)
SELECT venue_id, dish, mentions, mean_score, negative_share,
    CASE
        WHEN popular AND liked THEN 'Estrella' WHEN popular THEN 'Problema' WHEN liked THEN 'Oportunidad'
        ELSE 'Bajo interés'
    END AS quadrant,
    bool_or(len([word FOR word IN words IF contains(entry, word)]) >= least(len(words), 2))
        FILTER (len(words) > 0 AND entry IS NOT NULL) AS on_menu
FROM dishes LEFT JOIN menu USING (venue_id)
GROUP BY ALL
