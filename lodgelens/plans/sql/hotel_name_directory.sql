-- The hotel names in order, each with its first listing.
SELECT hotel_name, row_number() OVER (ORDER BY hotel_name) AS rank,
    min(listing_no) AS listing_no, first(hotel_id ORDER BY listing_no) AS hotel_id,
    count(*) AS listings, count(DISTINCT hotel_id) AS hotel_count
FROM hotels
WHERE hotel_name IS NOT NULL
GROUP BY hotel_name
