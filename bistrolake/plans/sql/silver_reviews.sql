-- uses: folded_reviews
WITH parsed AS (
    SELECT *,
        regexp_extract(folded_date_text, 'hace (una?|\d{1,3}) (dia|semana|mes|ano)', ['count', 'unit']) AS ago,
        regexp_extract(folded_price_range, '(\d+) *- *(\d+)', ['low', 'high']) AS band,
        try_cast(regexp_extract(folded_price_range, 'mas de (\d+)', 1) AS double) AS above
    FROM folded_reviews
)
SELECT review_id, venue_id, platform, author,
    if(platform = 'maps',
        DATE '2026-08-21' - coalesce(try_cast(ago.count AS int), 1)
            * MAP {'dia': 1, 'semana': 7, 'mes': 30, 'ano': 365}[ago.unit],
        try_cast(regexp_extract(date_text, '^\d{4}-\d{2}-\d{2}$') AS date)) AS review_date,
    coalesce(try_cast(band.low AS double), above) AS price_min,
    coalesce(try_cast(band.high AS double), 1.25 * above) AS price_max, (price_min + price_max) / 2 AS price_mid,
    [trim(dish) FOR dish IN string_split(coalesce(dishes_mentioned, ''), ',') IF trim(dish) <> ''] AS dishes_raw,
    coalesce(regexp_matches(folded_owner_reply, '\bsi\b'), false) AS owner_responded
FROM parsed
