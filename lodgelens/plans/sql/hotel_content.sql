-- The text of every searchable listing.
SELECT * FROM listing_texts SEMI JOIN catalogue_lenient USING (listing_no)
