-- Every spelling of a score, with its value under the strict and the lenient rule.
WITH texts AS (
    SELECT source_column, raw_text
    FROM hotels
    UNPIVOT (raw_text FOR source_column IN
        (total_score, location, cleanliness, service, facilities, value_for_money))
    UNION ALL
    SELECT 'score', score FROM hotel_reviews WHERE score IS NOT NULL
), counted AS (
    SELECT source_column, raw_text, count(*) AS occurrences,
        regexp_replace(replace(raw_text, ',', '.'), '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS tidy,
        try_cast(tidy AS DOUBLE) AS number
    FROM texts
    GROUP BY source_column, raw_text
)
SELECT source_column, raw_text, occurrences,
    CASE WHEN isfinite(number) AND regexp_full_match(raw_text, '\d+([.,]\d+)?')
        THEN number END AS strict_value,
    CASE WHEN isfinite(number) AND regexp_full_match(tidy, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN number END AS lenient_value
FROM counted
