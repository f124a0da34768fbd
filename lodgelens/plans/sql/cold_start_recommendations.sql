-- For requests of guests without training ratings, the favourites of their travel group.
WITH requests AS (
    SELECT DISTINCT request_id, coalesce(num_results, 5) AS wanted,
        lower(trim(group_name, ' ')) AS travel_group,
        if(reviewer_name IS NULL, NULL, lower(concat_ws('_',
            trim(reviewer_name, ' '), trim(nationality, ' '), trim(group_name, ' ')))) AS guest_key
    FROM recommend_requests
), candidates AS (
    SELECT request_id, wanted, hotel_id, count(*) AS ratings, avg(rating) AS avg_rating
    FROM rating_triples
    JOIN hotel_reviews USING (review_no, hotel_id)
    JOIN requests q ON travel_group IS NULL OR travel_group = lower(trim(group_name, ' '))
    WHERE NOT EXISTS (FROM rating_split s WHERE split = 'train' AND s.guest_key = q.guest_key)
    GROUP BY ALL
    HAVING count(*) > 5
)
SELECT request_id, row_number() OVER best::INTEGER AS rank, hotel_id, ratings, avg_rating
FROM candidates
WINDOW best AS (PARTITION BY request_id ORDER BY round(avg_rating, 6) DESC, hotel_id)
QUALIFY rank <= wanted
