-- The unit-length weights of every corpus under both schemes.
SELECT scheme, corpus, listing_no, term,
    tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY scheme, corpus, listing_no)) AS weight
FROM corpus_postings JOIN corpus_vocabulary USING (scheme, corpus, term)
WHERE idf > 0
