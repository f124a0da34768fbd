-- One current row per hotel: its latest update, or else its first exported listing.
SELECT hotel_id, origin, origin_no, hotel_name, hotel_rank, hotel_address,
    total_score, location, cleanliness, service, facilities, value_for_money,
    comments_count, hotel_description
FROM (
    SELECT *, 'update' AS origin, update_no AS origin_no
    FROM hotel_updates
    QUALIFY row_number() OVER (
        PARTITION BY hotel_id ORDER BY crawled_at DESC NULLS LAST, update_no DESC) = 1
    UNION ALL BY NAME
    SELECT *, 'export' AS origin, listing_no AS origin_no
    FROM hotels ANTI JOIN hotel_updates USING (hotel_id)
    QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY listing_no) = 1
)
WHERE hotel_id IS NOT NULL
