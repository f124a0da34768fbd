-- How far the hits of the two methods coincide.
WITH hits AS (
    SELECT request_id,
        list(listing_no ORDER BY rank) FILTER (scheme = 'smooth') AS smooth,
        list(listing_no ORDER BY rank) FILTER (scheme = 'log2') AS log2
    FROM search_rankings
    WHERE corpus = 'above 5' AND rank <= 5 AND round(similarity, 6) > 0
    GROUP BY request_id
)
SELECT request_id,
    coalesce(len(smooth), 0)::INTEGER AS smooth_hits,
    coalesce(len(log2), 0)::INTEGER AS log2_hits,
    coalesce(len(list_intersect(smooth, log2)), 0)::INTEGER AS shared_hits,
    coalesce(smooth[1] = log2[1], false) AS same_first
FROM (SELECT DISTINCT request_id FROM search_requests) LEFT JOIN hits USING (request_id)
