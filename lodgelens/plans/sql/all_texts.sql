-- Every text that is cut into words, identified by its source and number.
SELECT 'listing' AS source, listing_no AS text_no, content AS text FROM listing_texts
UNION ALL
SELECT DISTINCT 'query', request_id, query_text FROM search_requests
UNION ALL
SELECT 'review', review_no, body FROM hotel_reviews
