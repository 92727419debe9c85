-- uses: folded_answers, silver_review_aspects
WITH answers AS (
    SELECT *, coalesce(
        contains(folded, nullif(trim(regexp_replace(lower(strip_accents(brand)), '[\s\p{Z}]+', ' ', 'g')), '')), false
    ) AS names_brand
    FROM folded_answers
), attributes AS (
    SELECT DISTINCT answer_id, venue_id, provider, names_brand, canonical AS entity_name
    FROM answers JOIN review_terms ON kind = 'attribute' AND regexp_matches(folded, '\b' || regexp_escape(term))
), complaints AS (
    SELECT venue_id, entity_name FROM silver_review_aspects WHERE entity_type = 'attribute'
    GROUP BY venue_id, entity_name HAVING avg(aspect_score) < -1e-8
), leaders AS (
    SELECT venue_id, provider, entity_name AS top_attribute
    FROM attributes
    WHERE names_brand
    GROUP BY venue_id, provider, entity_name
    QUALIFY row_number() OVER (PARTITION BY venue_id, provider ORDER BY count(*) DESC, entity_name) = 1
)
SELECT venue_id, provider, count(*) AS answers, avg(names_brand::int) AS share_of_voice,
    avg((answer_id IN (SELECT answer_id FROM attributes JOIN complaints USING (venue_id, entity_name)))::int)
        AS alert_rate,
    100 * (0.7 * share_of_voice + 0.3 * (1 - alert_rate)) AS positioning_score, top_attribute
FROM answers LEFT JOIN leaders USING (venue_id, provider)
GROUP BY venue_id, provider, top_attribute
