-- uses: folded_reviews, silver_reviews
SELECT review_id, kind AS entity_type, canonical AS entity_name, venue_id
FROM (SELECT review_id, venue_id, unnest(dishes_raw) AS dish FROM silver_reviews)
JOIN review_terms ON kind = 'dish' AND term = trim(regexp_replace(lower(strip_accents(dish)), '[\s\p{Z}]+', ' ', 'g'))
UNION
SELECT review_id, kind, canonical, venue_id
FROM folded_reviews JOIN review_terms ON kind IN ('staff', 'attribute') AND contains(folded_review_text, term)
WHERE CASE WHEN contains(folded_review_text, term) THEN regexp_matches(
    folded_review_text, '(^|[^\pL\pN_])' || regexp_escape(term) || if(kind = 'staff', '($|[^\pL\pN_])', '')) END
