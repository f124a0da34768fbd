-- The description and score tags of every filled listing.
SELECT listing_no, hotel_id, concat_ws(' ',
    nullif(regexp_replace(hotel_description, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
    string_agg(score_name || '_' || class, ' ' ORDER BY place)) AS content
FROM hotels JOIN filled_scores USING (listing_no)
GROUP BY listing_no, hotel_id, hotel_description
