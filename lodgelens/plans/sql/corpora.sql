-- The listings of every corpus: one per comment threshold in use, and the strictly valid one.
SELECT 'above ' || min_comments AS corpus, listing_no
FROM (SELECT 5 AS min_comments UNION SELECT min_comments FROM search_requests)
JOIN filled_listings ON comments_count > min_comments
UNION ALL
SELECT 'strict', listing_no FROM catalogue_strict WHERE comments_count > 5
