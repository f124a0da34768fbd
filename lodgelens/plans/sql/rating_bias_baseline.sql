-- Damped biases after twenty steps that estimate hotels and guests in turn.
WITH RECURSIVE ends AS (
    SELECT own.kind, own.entity_key, other.kind AS other_kind, other.entity_key AS other_key,
        own.rating, avg(own.rating) OVER () AS mean
    FROM rating_entities own
    JOIN rating_entities other ON own.review_no = other.review_no AND own.kind <> other.kind
), biases AS (
    SELECT DISTINCT 0 AS step, kind, entity_key, 0::DOUBLE AS bias FROM ends WHERE kind = 'guest'
    UNION ALL
    SELECT step + 1, e.kind, e.entity_key, sum(rating - mean - bias) / (count(*) + 5)
    FROM biases b JOIN ends e ON other_kind = b.kind AND other_key = b.entity_key
    WHERE step < 20
    GROUP BY step, e.kind, e.entity_key
)
SELECT kind, entity_key, count(*) AS ratings, avg(rating) AS avg_rating,
    any_value(mean + bias) AS adjusted_rating
FROM ends JOIN biases USING (kind, entity_key)
WHERE step >= 19
GROUP BY kind, entity_key
