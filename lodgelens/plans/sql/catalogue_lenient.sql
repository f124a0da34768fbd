-- The searchable listings.
SELECT * FROM filled_listings WHERE comments_count > 5
