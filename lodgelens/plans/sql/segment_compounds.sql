-- Review bodies with the lexicon's words joined.
SELECT review_no, coalesce(string_agg(token, ' ' ORDER BY place), '') AS segmented,
    count(token)::INTEGER AS tokens, count(*) FILTER (syllables > 1)::INTEGER AS compounds
FROM hotel_reviews
LEFT JOIN segmented_tokens ON source = 'review' AND text_no = review_no
WHERE body IS NOT NULL
GROUP BY review_no
