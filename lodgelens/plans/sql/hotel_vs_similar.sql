-- Each listing's aspect scores beside those of its similar listings.
SELECT own.listing_no, own.score_name AS aspect, own.score AS hotel_score,
    avg(peer.score) AS peer_score,
    count(*) FILTER (round(peer.score, 6) > round(own.score, 6))::INTEGER AS better_peers
FROM filled_scores own
SEMI JOIN catalogue_lenient USING (listing_no)
LEFT JOIN similar_hotels USING (listing_no)
LEFT JOIN filled_scores peer ON peer.listing_no = similar_listing_no AND peer.place = own.place
WHERE own.place > 1
GROUP BY ALL
