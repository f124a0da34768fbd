-- The index of plain words, built afresh from the current row of each hotel.
WITH parsed AS (
    SELECT hotel_id, comments_count, hotel_description, score_name,
        try_cast(regexp_extract(replace(raw_text, ',', '.'),
            '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*$', 1) AS DOUBLE) AS number,
        CASE WHEN isfinite(number) THEN number END AS given
    FROM catalogue_upsert
    UNPIVOT INCLUDE NULLS (raw_text FOR score_name IN
        (total_score, location, cleanliness, service, facilities, value_for_money))
    WHERE hotel_description IS NOT NULL
    QUALIFY count(given) OVER (PARTITION BY hotel_id) > 0
), filled AS (
    SELECT *, coalesce(given, round(median(given) OVER (PARTITION BY score_name), 12)) AS score
    FROM parsed
), texts AS (
    SELECT hotel_id, hotel_description || ' ' || string_agg(score_name || CASE
        WHEN score < 6 THEN '_low' WHEN score < 8 THEN '_medium' WHEN score >= 8 THEN '_high'
        ELSE '_unknown' END, ' ') AS text
    FROM filled
    WHERE comments_count > 5
    GROUP BY hotel_id, hotel_description
), counted AS (
    SELECT hotel_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (
        SELECT hotel_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS term FROM texts
    )
    WHERE term NOT IN (SELECT word FROM stop_words)
    GROUP BY hotel_id, term
)
SELECT hotel_id, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY hotel_id)) AS weight
FROM (SELECT *, tf * (ln((1 + (SELECT count(*) FROM texts)) / (1 + df)) + 1) AS raw FROM counted)
