-- Each hotel's best reviews as one list.
SELECT hotel_id, list(
    struct_pack(review_no, reviewer_name, group_name, score, review_date, title, body) ORDER BY rank
) AS reviews
FROM top_reviews
GROUP BY hotel_id
