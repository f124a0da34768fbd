-- The typed reviews, with the days between their date and their collection.
SELECT t.*, ((collected_at AT TIME ZONE 'UTC')::DATE - review_day)::INTEGER AS days_late
FROM reviews_typed t JOIN hotel_reviews USING (review_no)
