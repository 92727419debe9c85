-- The assistants' answers with their folded text.
SELECT *, trim(regexp_replace(lower(strip_accents(coalesce(response_text, ''))), '[\s\p{Z}]+', ' ', 'g')) AS folded
FROM assistant_answers
