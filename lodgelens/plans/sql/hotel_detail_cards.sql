-- The detail view of every searchable listing.
SELECT listing_no, hotel_id, hotel_name, hotel_address, hotel_rank, hotel_description,
    total_text, aspect_texts,
    coalesce(reviews, []) AS best_reviews, coalesce(listings, []) AS similar_listings
FROM catalogue_lenient
JOIN display_texts USING (listing_no)
LEFT JOIN shown_reviews USING (hotel_id)
LEFT JOIN (
    SELECT listing_no, list(similar_listing_no ORDER BY rank) AS listings
    FROM listing_neighbours
    WHERE corpus = 'above 5'
    GROUP BY listing_no
) USING (listing_no)
