-- Once all reviews have arrived, the live counts are those of the whole table.
SELECT * FROM review_breakdowns
