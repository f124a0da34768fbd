-- The lower-cased tokens of reviews without digits, stop words and short ones included.
SELECT text_no AS review_no, place, regexp_replace(lower(token), '\p{Nd}', '', 'g') AS word
FROM segmented_tokens
WHERE source = 'review' AND word <> ''
