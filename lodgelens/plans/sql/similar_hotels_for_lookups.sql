-- The similar listings of every hotel that a user opened.
SELECT request_id, s.listing_no, rank, similar_listing_no, hotel_name, similarity
FROM (SELECT DISTINCT request_id, hotel_id FROM hotel_lookups)
JOIN anchor_listings USING (hotel_id)
JOIN similar_hotels s USING (listing_no)
JOIN hotels h ON h.listing_no = similar_listing_no
