-- Per score: the median, how often it was filled in, and the class sizes.
SELECT score_name, any_value(median_score) AS median_score,
    count(*) FILTER (comments_count > 5 AND lenient_value IS NULL AND score IS NOT NULL)
        AS filled_listings,
    count(*) FILTER (comments_count > 5 AND class = 'low') AS low_listings,
    count(*) FILTER (comments_count > 5 AND class = 'medium') AS medium_listings,
    count(*) FILTER (comments_count > 5 AND class = 'high') AS high_listings
FROM unnest(['total_score', 'location', 'cleanliness', 'service', 'facilities', 'value_for_money'])
    AS names (score_name)
LEFT JOIN filled_scores USING (score_name)
LEFT JOIN hotels USING (listing_no)
GROUP BY score_name
