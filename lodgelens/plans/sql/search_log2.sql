-- The five best listings for every query, by segmented words.
SELECT request_id, rank, listing_no, hotel_id, similarity
FROM search_rankings JOIN hotels USING (listing_no)
WHERE scheme = 'log2' AND corpus = 'above 5' AND rank <= 5
