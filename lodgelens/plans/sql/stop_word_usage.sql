-- The tokens that each stop word removes under each treatment.
WITH tokens AS (
    SELECT scheme AS treatment, term AS word
    FROM search_tokens JOIN catalogue_lenient ON source = 'listing' AND text_no = listing_no
    UNION ALL
    SELECT 'review', word FROM review_tokens
)
SELECT word,
    count(*) FILTER (treatment = 'smooth') AS plain_removed,
    count(*) FILTER (treatment = 'log2') AS segmented_removed,
    count(*) FILTER (treatment = 'review') AS review_removed
FROM (SELECT DISTINCT word FROM stop_words) LEFT JOIN tokens USING (word)
GROUP BY word
