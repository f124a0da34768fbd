-- The best listings for every request under its own settings.
SELECT request_id, rank, listing_no, hotel_id, hotel_name, hotel_rank, total_score, similarity
FROM (
    SELECT DISTINCT request_id, coalesce(num_results, 5) AS wanted,
        'above ' || coalesce(min_comments, 5) AS corpus,
        CASE coalesce(search_method, 'Generate Similar')
            WHEN 'Generate Similar' THEN 'log2' WHEN 'Cosine Similarity' THEN 'smooth' END AS scheme
    FROM search_requests
)
JOIN search_rankings USING (request_id, scheme, corpus)
JOIN filled_listings USING (listing_no)
WHERE rank <= wanted
