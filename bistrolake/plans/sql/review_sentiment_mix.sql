-- uses: silver_reviews
SELECT s.venue_id, s.platform, sentiment, count(*) AS review_count,
    count(*) / sum(count(*)) OVER (PARTITION BY s.venue_id, s.platform) AS platform_share,
    avg(owner_responded::int) AS response_rate, median(price_mid) AS median_price
FROM silver_reviews s JOIN reviews USING (review_id)
WHERE sentiment IS NOT NULL
GROUP BY s.venue_id, s.platform, sentiment
