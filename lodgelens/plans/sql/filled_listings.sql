-- Filled and classified listings, whatever their number of comments.
SELECT listing_no, hotel_id, hotel_name, hotel_rank, hotel_address, hotel_description,
    comments_count,
    s[1] AS total_score, s[2] AS location, s[3] AS cleanliness,
    s[4] AS service, s[5] AS facilities, s[6] AS value_for_money,
    c[1] AS total_score_class, c[2] AS location_class, c[3] AS cleanliness_class,
    c[4] AS service_class, c[5] AS facilities_class, c[6] AS value_for_money_class
FROM hotels
JOIN (
    SELECT listing_no, list(score ORDER BY place) AS s, list(class ORDER BY place) AS c
    FROM filled_scores
    GROUP BY listing_no
) USING (listing_no)
