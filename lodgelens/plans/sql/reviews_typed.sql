-- Reviews with a numeric score, a date, a guest key and an unquoted title.
WITH written AS (
    SELECT *, regexp_extract(
        regexp_replace(review_date, '[\t-\r\x85\pZ]+', ' ', 'g'),
        '(\d{1,2}) tháng (\d{1,2}) (?:năm )?(\d{4})', ['d', 'm', 'y']) AS parts
    FROM hotel_reviews
)
SELECT review_no, hotel_id,
    CASE WHEN reviewer_name IS NOT NULL THEN lower(concat_ws('_',
        trim(reviewer_name, ' '), trim(nationality, ' '), trim(group_name, ' '))) END AS guest_key,
    lenient_value AS score, score_level,
    CASE WHEN parts.y BETWEEN '1678' AND '2261'
        THEN try_cast(concat_ws('-', parts.y, parts.m, parts.d) AS DATE) END AS review_day,
    regexp_replace(title, '["“”]', '', 'g') AS title
FROM written
LEFT JOIN score_parsing ON source_column = 'score' AND raw_text = score
