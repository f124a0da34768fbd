-- One row per use of a meaningful word in a review.
SELECT review_no, place, word, hotel_id, group_name,
    CASE score_level WHEN 'Trên cả tuyệt vời' THEN 'high' WHEN 'Hài Lòng' THEN 'low' END AS side
FROM review_tokens JOIN hotel_reviews USING (review_no)
WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop_words)
