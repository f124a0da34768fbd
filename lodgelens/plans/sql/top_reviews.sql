-- The three highest-scored reviews of each hotel.
SELECT hotel_id, row_number() OVER best::INTEGER AS rank,
    review_no, reviewer_name, group_name, t.score, review_date, t.title, body
FROM hotel_reviews JOIN reviews_typed t USING (review_no, hotel_id)
WINDOW best AS (PARTITION BY hotel_id ORDER BY t.score DESC NULLS LAST, review_no)
QUALIFY rank <= 3
