-- Six rows per raw listing: each score under both rules.
SELECT listing_no, source_column AS score_name, strict_value, lenient_value
FROM hotels
UNPIVOT INCLUDE NULLS (raw_text FOR source_column IN
    (total_score, location, cleanliness, service, facilities, value_for_money))
LEFT JOIN score_parsing USING (source_column, raw_text)
