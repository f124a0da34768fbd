-- Review bodies reduced to their meaningful words.
SELECT review_no, coalesce(string_agg(word, ' ' ORDER BY place), '') AS clean_text,
    count(word)::INTEGER AS words
FROM hotel_reviews LEFT JOIN review_words USING (review_no)
WHERE body IS NOT NULL
GROUP BY review_no
