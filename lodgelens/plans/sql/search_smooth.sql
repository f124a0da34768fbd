-- The five best listings for every query, by plain words.
SELECT request_id, rank, listing_no, hotel_id, similarity
FROM search_rankings JOIN hotels USING (listing_no)
WHERE scheme = 'smooth' AND corpus = 'above 5' AND rank <= 5
