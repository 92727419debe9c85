-- uses: folded_answers
WITH tracked AS (
    SELECT *, trim(regexp_replace(lower(strip_accents(tracked_name)), '[\s\p{Z}]+', ' ', 'g')) AS name
    FROM (SELECT *, unnest(list_distinct(list_append(competitors, brand))) AS tracked_name FROM folded_answers)
)
SELECT venue_id, provider, tracked_name, bool_or(tracked_name = brand) AS is_brand, count(*) AS answers,
    count(*) FILTER (name <> '' AND contains(folded, name)) AS mentions, mentions / answers AS share_of_voice
FROM tracked
GROUP BY venue_id, provider, tracked_name
