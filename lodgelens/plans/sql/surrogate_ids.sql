-- Dense ids in key order.
SELECT kind, entity_key,
    row_number() OVER (PARTITION BY kind ORDER BY entity_key)::INTEGER - 1 AS entity_id,
    count(*) AS ratings
FROM rating_entities
GROUP BY kind, entity_key
