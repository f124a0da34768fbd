-- The counted terms of every corpus under both schemes.
SELECT scheme, corpus, listing_no, term, tf
FROM corpora JOIN search_terms ON source = 'listing' AND text_no = listing_no
