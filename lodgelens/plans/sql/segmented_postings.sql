-- The counted segmented words of every searchable listing.
SELECT listing_no, term, tf
FROM search_terms JOIN catalogue_lenient ON source = 'listing' AND text_no = listing_no
WHERE scheme = 'log2'
