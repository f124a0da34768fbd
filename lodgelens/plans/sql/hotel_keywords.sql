-- The ten heaviest terms of every listing.
SELECT listing_no, row_number() OVER heaviest::INTEGER AS rank, term, weight
FROM tfidf_log2
WINDOW heaviest AS (PARTITION BY listing_no ORDER BY round(weight, 6) DESC, term)
QUALIFY rank <= 10
