-- The distinct reviews with the folded form of their texts.
WITH kept AS (
    SELECT DISTINCT ON (venue_id, trim(author), review_text) * REPLACE (trim(author) AS author)
    FROM reviews
    ORDER BY review_id
), folded AS (
    SELECT review_id,
        trim(regexp_replace(lower(strip_accents(replace(
            COLUMNS('^(author|profile_detail|date_text|price_range|.*_aspects|owner_reply|review_text)$'), '…', '...'
        ))), '[\s\p{Z}]+', ' ', 'g')) AS 'folded_\1'
    FROM kept
)
SELECT * FROM kept JOIN folded USING (review_id)
