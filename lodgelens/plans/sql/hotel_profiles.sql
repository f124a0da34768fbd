-- The display texts of every searchable listing.
SELECT listing_no, hotel_name, hotel_address, hotel_rank, total_text, total_text_long, aspect_texts
FROM catalogue_lenient JOIN display_texts USING (listing_no)
