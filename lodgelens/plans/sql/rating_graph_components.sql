-- Hotels connected by shared guests: the lowest hotel id spreads until nothing changes.
WITH RECURSIVE labels (hotel_id, component) USING KEY (hotel_id) AS (
    SELECT DISTINCT hotel_id, hotel_id FROM rating_triples
    UNION ALL
    SELECT hotel_id, min(offered)
    FROM (
        SELECT guest_key, min(component) AS offered
        FROM labels JOIN rating_triples USING (hotel_id)
        GROUP BY guest_key
    )
    JOIN rating_triples USING (guest_key)
    JOIN recurring.labels USING (hotel_id)
    WHERE offered < component
    GROUP BY hotel_id
), sizes AS (
    SELECT component,
        count(DISTINCT hotel_id) AS hotel_count, count(DISTINCT guest_key) AS guest_count
    FROM labels JOIN rating_triples USING (hotel_id)
    GROUP BY component
)
SELECT hotel_id, component, hotel_count, guest_count FROM labels JOIN sizes USING (component)
