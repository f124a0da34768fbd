-- Up to five similar listings by the terms that at most a fifth of the catalogue uses.
WITH weights AS (
    SELECT listing_no, term,
        weight / sqrt(sum(weight * weight) OVER (PARTITION BY listing_no)) AS weight
    FROM tfidf_smooth JOIN term_dictionary USING (term)
    WHERE scheme = 'smooth' AND 5 * df <= (SELECT count(*) FROM catalogue_lenient)
), products AS (
    SELECT a.listing_no, b.listing_no AS similar_listing_no, sum(a.weight * b.weight) AS similarity
    FROM weights a JOIN weights b USING (term)
    WHERE a.listing_no <> b.listing_no
    GROUP BY ALL
)
SELECT listing_no, row_number() OVER best::INTEGER AS rank, similar_listing_no, similarity
FROM products
WINDOW best AS (PARTITION BY listing_no ORDER BY round(similarity, 6) DESC, similar_listing_no)
QUALIFY rank <= 5
