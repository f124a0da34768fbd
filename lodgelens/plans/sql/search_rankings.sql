-- All listings in order, for every request under both schemes, in its own and the default corpus.
WITH searches AS (
    SELECT DISTINCT request_id, unnest(['smooth', 'log2']) AS scheme, corpus
    FROM (
        SELECT request_id, 'above ' || unnest([5, min_comments]) AS corpus FROM search_requests
    )
), asked AS (
    SELECT request_id, scheme, corpus, term, tf * idf / sqrt(
        sum(pow(tf * idf, 2)) OVER (PARTITION BY request_id, scheme, corpus)) AS query_weight
    FROM searches
    JOIN (SELECT *, text_no AS request_id FROM search_terms WHERE source = 'query')
        USING (request_id, scheme)
    JOIN corpus_vocabulary USING (scheme, corpus, term)
    WHERE idf > 0
), products AS (
    SELECT request_id, scheme, corpus, listing_no, sum(query_weight * weight) AS product
    FROM asked JOIN corpus_weights USING (scheme, corpus, term)
    GROUP BY ALL
)
SELECT request_id, scheme, corpus, listing_no, coalesce(product, 0) AS similarity,
    row_number() OVER (
        PARTITION BY request_id, scheme, corpus ORDER BY round(similarity, 6) DESC, listing_no
    )::INTEGER AS rank
FROM searches
JOIN corpora USING (corpus)
LEFT JOIN products USING (request_id, scheme, corpus, listing_no)
