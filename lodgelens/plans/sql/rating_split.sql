-- The ratings, divided 80/20 by a hash of the review number.
SELECT *, CASE WHEN ('0x' || md5(review_no || ':42')[:8])::BIGINT % 100 < 80
    THEN 'train' ELSE 'test' END AS split
FROM rating_triples
