-- Guest, hotel and rating of every complete review of a valid hotel.
SELECT review_no, guest_key, hotel_id, strict_value AS rating
FROM hotel_reviews r
JOIN reviews_typed USING (review_no, hotel_id)
JOIN score_parsing ON source_column = 'score' AND raw_text = r.score
WHERE body IS NOT NULL AND reviewer_name IS NOT NULL AND strict_value IS NOT NULL
    AND hotel_id IN (SELECT hotel_id FROM catalogue_strict)
