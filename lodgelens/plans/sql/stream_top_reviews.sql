-- Once all reviews have arrived, the live best reviews are those of the whole table.
SELECT hotel_id, rank, review_no, score, title FROM top_reviews
