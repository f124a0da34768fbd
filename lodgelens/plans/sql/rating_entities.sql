-- The guest and the hotel of every rating.
SELECT review_no, 'guest' AS kind, guest_key AS entity_key, rating FROM rating_triples
UNION ALL
SELECT review_no, 'hotel', hotel_id, rating FROM rating_triples
