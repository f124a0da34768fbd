-- The five most similar listings by plain words, in the default and in the strict corpus.
WITH products AS (
    SELECT corpus, a.listing_no, b.listing_no AS similar_listing_no,
        sum(a.weight * b.weight) AS product
    FROM corpus_weights a JOIN corpus_weights b USING (scheme, corpus, term)
    WHERE scheme = 'smooth' AND corpus IN ('above 5', 'strict')
    GROUP BY ALL
), others AS (
    SELECT corpus, a.listing_no, b.listing_no AS similar_listing_no
    FROM corpora a JOIN corpora b USING (corpus)
    WHERE a.listing_no <> b.listing_no AND corpus IN ('above 5', 'strict')
)
SELECT corpus, listing_no, similar_listing_no, coalesce(product, 0) AS similarity,
    row_number() OVER (
        PARTITION BY corpus, listing_no ORDER BY round(similarity, 6) DESC, similar_listing_no
    )::INTEGER AS rank
FROM others LEFT JOIN products USING (corpus, listing_no, similar_listing_no)
QUALIFY rank <= 5
