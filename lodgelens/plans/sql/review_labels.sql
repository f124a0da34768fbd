-- One row per review of a hotel and dimension in which it has a label.
SELECT hotel_id, points, dimension, label
FROM (
    SELECT r.hotel_id, t.score AS points,
        nationality, group_name, room_type, r.score_level,
        regexp_replace(t.score::DECIMAL(38, 12)::VARCHAR, '(\.\d+?)0*$', '\1') AS score
    FROM hotel_reviews r JOIN reviews_typed t USING (review_no)
    WHERE r.hotel_id IS NOT NULL
)
UNPIVOT (label FOR dimension IN (nationality, group_name, room_type, score, score_level))
