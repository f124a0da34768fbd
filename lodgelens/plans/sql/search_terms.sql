-- The counted terms of listings and queries under both schemes.
SELECT scheme, source, text_no, term, count(*) AS tf
FROM search_tokens
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY ALL
