-- The scores of listings with a description and any score, filled with medians and classified.
WITH kept AS (
    SELECT listing_no, score_name, lenient_value
    FROM listing_scores JOIN hotels USING (listing_no)
    WHERE hotel_description IS NOT NULL
    QUALIFY count(lenient_value) OVER (PARTITION BY listing_no) > 0
), medians AS (
    SELECT score_name, round(median(lenient_value), 12) AS median_score FROM kept GROUP BY ALL
)
SELECT listing_no, score_name, lenient_value, median_score,
    list_position(
        ['total_score', 'location', 'cleanliness', 'service', 'facilities', 'value_for_money'],
        score_name) AS place,
    coalesce(lenient_value, median_score) AS score,
    CASE WHEN score < 6 THEN 'low' WHEN score < 8 THEN 'medium' WHEN score >= 8 THEN 'high'
        ELSE 'unknown' END AS class
FROM kept JOIN medians USING (score_name)
