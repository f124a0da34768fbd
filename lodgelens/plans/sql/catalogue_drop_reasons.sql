-- Whether each catalogue keeps a raw listing, or the first reason why not.
SELECT listing_no, hotel_id, lenient_missing, strict_missing,
    CASE WHEN lenient_missing = 6 THEN 'no_scores'
        WHEN hotel_description IS NULL THEN 'no_description'
        WHEN coalesce(comments_count, 0) <= 5 THEN 'few_comments'
        ELSE 'kept' END AS lenient_status,
    CASE WHEN strict_missing > 0 THEN 'invalid_score'
        WHEN hotel_description IS NULL THEN 'no_description'
        ELSE 'kept' END AS strict_status,
    count(hotel_id) OVER (PARTITION BY hotel_id) > 1 AS repeated_id
FROM hotels
JOIN (
    SELECT listing_no,
        (6 - count(lenient_value))::INTEGER AS lenient_missing,
        (6 - count(strict_value))::INTEGER AS strict_missing
    FROM listing_scores
    GROUP BY listing_no
) USING (listing_no)
