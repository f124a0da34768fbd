-- Review volume and mean score of each hotel in the months that have a review.
SELECT * FROM monthly_trend WHERE reviews > 0
