-- uses: silver_reviews
SELECT review_id, s.venue_id, s.platform, s.author, review_date, review_text,
    (row_number() OVER (PARTITION BY s.venue_id ORDER BY review_date, review_id))::int AS urgency_rank
FROM (
    FROM silver_reviews QUALIFY review_date >= max(review_date) OVER (PARTITION BY venue_id) - INTERVAL 6 MONTH
) s
JOIN reviews USING (review_id)
WHERE sentiment = 'Negativo' AND NOT owner_responded
