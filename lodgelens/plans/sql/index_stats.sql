-- The size of both indexes.
SELECT scheme, count(DISTINCT listing_no) AS listings, count(DISTINCT term) AS terms,
    count(term) AS postings, coalesce(sum(tf), 0)::BIGINT AS tokens, coalesce(max(df), 0) AS max_df
FROM (VALUES ('smooth'), ('log2')) AS schemes (scheme)
LEFT JOIN (
    SELECT *
    FROM corpus_postings JOIN term_dictionary USING (scheme, term)
    WHERE corpus = 'above 5'
) USING (scheme)
GROUP BY scheme
