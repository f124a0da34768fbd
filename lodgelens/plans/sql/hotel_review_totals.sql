-- What the listings of each hotel state, and what was collected.
WITH listed AS (
    SELECT hotel_id, count(*) AS listings,
        first(comments_count ORDER BY listing_no) AS comments_count,
        first(lenient_value ORDER BY listing_no) AS total_score
    FROM hotels JOIN listing_scores USING (listing_no)
    WHERE score_name = 'total_score'
    GROUP BY hotel_id
), reviewed AS (
    SELECT hotel_id, count(*) AS reviews, avg(score) AS avg_score,
        min(review_day) AS first_day, max(review_day) AS last_day
    FROM reviews_typed
    GROUP BY hotel_id
)
SELECT hotel_id, coalesce(listings, 0) AS listings, coalesce(reviews, 0) AS reviews,
    comments_count, total_score, avg_score, first_day, last_day
FROM listed FULL JOIN reviewed USING (hotel_id)
WHERE hotel_id IS NOT NULL
