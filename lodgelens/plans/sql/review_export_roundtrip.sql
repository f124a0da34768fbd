-- The reviews as CSV gives them back: unchanged, except that empty text is null.
SELECT review_no, nullif(COLUMNS(* EXCLUDE (review_no, collected_at)), '') FROM hotel_reviews
