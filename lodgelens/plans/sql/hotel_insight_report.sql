-- All reports for each hotel name.
WITH named AS (
    SELECT hotel_name, hotel_id, listing_no FROM hotel_name_directory
), of_listing AS (
    SELECT listing_no, 'hotel' AS section, aspect AS label, hotel_score AS score FROM hotel_vs_all
    UNION ALL
    SELECT listing_no, 'all_hotels', aspect, all_hotels_score FROM hotel_vs_all
), of_hotel AS (
    SELECT hotel_id, dimension AS section, label, reviews AS amount, NULL AS score
    FROM review_breakdowns
    UNION ALL
    SELECT hotel_id, 'month', month_end::VARCHAR, reviews, avg_score FROM monthly_trend
    UNION ALL
    SELECT hotel_id, side || '_words', word, occurrences, NULL FROM top_words_high_low
)
SELECT hotel_name, hotel_id, section, label, amount, score
FROM named JOIN of_hotel USING (hotel_id)
UNION ALL
SELECT hotel_name, hotel_id, section, label, NULL, score
FROM named JOIN of_listing USING (listing_no)
