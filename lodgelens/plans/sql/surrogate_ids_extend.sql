-- Dense ids in key order within the load that introduced each key.
SELECT kind, entity_key,
    row_number() OVER (PARTITION BY kind ORDER BY load_no, entity_key)::INTEGER - 1 AS entity_id,
    load_no
FROM (
    SELECT kind, entity_key,
        min(if(collected_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00', 2, 1)) AS load_no
    FROM rating_entities JOIN hotel_reviews USING (review_no)
    GROUP BY kind, entity_key
)
