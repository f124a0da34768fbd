-- As many listings as each request asks for, by plain words.
SELECT request_id, rank, listing_no, similarity
FROM search_rankings
JOIN (SELECT DISTINCT request_id, num_results FROM search_requests) USING (request_id)
WHERE scheme = 'smooth' AND corpus = 'above 5' AND rank <= coalesce(num_results, 5)
