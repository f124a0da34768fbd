-- Every pair of listings with a cosine of at least 0.8.
WITH weights AS (
    SELECT listing_no, hotel_id, term, weight FROM tfidf_log2 JOIN hotels USING (listing_no)
)
SELECT a.listing_no, b.listing_no AS other_listing_no, sum(a.weight * b.weight) AS similarity,
    coalesce(a.hotel_id = b.hotel_id, false) AS same_hotel
FROM weights a JOIN weights b USING (term)
WHERE a.listing_no < b.listing_no
GROUP BY ALL
HAVING round(similarity, 6) >= 0.8
