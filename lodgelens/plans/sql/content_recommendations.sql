-- Per guest, the unrated listings most similar to the hotels they liked.
WITH candidates AS (
    SELECT guest_key, similar_listing_no AS listing_no, similar_hotel_id AS hotel_id,
        sum(similarity) AS affinity
    FROM (SELECT DISTINCT guest_key, hotel_id FROM rating_triples WHERE rating >= 8)
    JOIN anchor_listings USING (hotel_id)
    JOIN similar_hotels USING (listing_no)
    GROUP BY guest_key, similar_listing_no, similar_hotel_id
)
SELECT guest_key, row_number() OVER best::INTEGER AS rank, listing_no, hotel_id, affinity
FROM candidates ANTI JOIN rating_triples USING (guest_key, hotel_id)
WINDOW best AS (PARTITION BY guest_key ORDER BY round(affinity, 6) DESC, listing_no)
QUALIFY rank <= 5
