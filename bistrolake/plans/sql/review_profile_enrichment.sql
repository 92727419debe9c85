-- uses: folded_reviews, csv_rows
WITH sampled AS (
    SELECT file_id, record_no, venue_id, field,
        [trim(regexp_replace(lower(strip_accents(replace(coalesce(text, ''), '…', '...'))), '[\s\p{Z}]+', ' ', 'g'))
            FOR text IN [field['autor'], field['texto']]] AS folded
    FROM csv_rows
    WHERE kind = 'engagement'
), profiles AS (
    SELECT *, regexp_extract(if(platform = 'maps', folded_profile_detail, NULL),
        '(local guide ?[·-] ?)?(\d+) ?resenas(?: ?[·-] ?(\d+) ?fotos)?', ['guide', 'written', 'photos']) AS profile
    FROM folded_reviews
)
SELECT DISTINCT ON (review_id) review_id,
    coalesce(MAP {'True': true, 'False': false}[field['es_local_guide']], profile.guide <> '', false) AS is_local_guide,
    coalesce(try_cast(regexp_extract(field['n_resenas_autor'], '^[+-]?\d+$') AS bigint),
        if(platform = 'maps', try_cast(profile.written AS bigint), contributions)) AS author_reviews,
    coalesce(try_cast(regexp_extract(field['n_fotos_autor'], '^[+-]?\d+$') AS bigint), try_cast(profile.photos
        AS bigint))
        AS author_photos,
    file_id IS NOT NULL AS is_enriched,
    try_cast(regexp_extract(field['reacciones_total'], '^[+-]?\d+$') AS bigint) AS reactions
FROM profiles p
LEFT JOIN sampled s ON s.venue_id = p.venue_id AND folded[1] = coalesce(folded_author, '')
    AND left(folded[2], 30) = left(coalesce(folded_review_text, ''), 30)
ORDER BY file_id, record_no
