-- How much more often high reviews use each word than low ones.
SELECT word, high_count, low_count,
    ((high_count + 1) / (sum(high_count) OVER () + count(*) OVER ()))
        / ((low_count + 1) / (sum(low_count) OVER () + count(*) OVER ())) AS ratio
FROM (
    SELECT word,
        count(*) FILTER (side = 'high') AS high_count, count(*) FILTER (side = 'low') AS low_count
    FROM review_words
    WHERE side IS NOT NULL
    GROUP BY word
)
