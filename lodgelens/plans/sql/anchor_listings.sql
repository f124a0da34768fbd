-- The searchable listing that stands for each hotel.
SELECT hotel_id, min(listing_no) AS listing_no FROM catalogue_lenient GROUP BY hotel_id
