-- Scores and classes as display text, rounded as decimals.
SELECT listing_no, arg_min(short, place) AS total_text, arg_min(long, place) AS total_text_long,
    list(short || ' (' || upper(class) || ')' ORDER BY place) FILTER (place > 1) AS aspect_texts
FROM (
    SELECT listing_no, place, class,
        coalesce(round(score::DECIMAL(30, 12), 1)::VARCHAR, 'N/A') AS short,
        coalesce(round(score::DECIMAL(30, 12), 2)::VARCHAR, 'N/A') AS long
    FROM filled_scores
)
GROUP BY listing_no
