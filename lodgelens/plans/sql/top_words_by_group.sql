-- The ten most frequent words of each travel group's high and low reviews.
SELECT group_name, side, row_number() OVER frequent::INTEGER AS rank, word,
    count(*) AS occurrences, count(DISTINCT hotel_id) AS hotel_count
FROM review_words
WHERE group_name IS NOT NULL AND side IS NOT NULL
GROUP BY group_name, side, word
WINDOW frequent AS (PARTITION BY group_name, side ORDER BY count(*) DESC, word)
QUALIFY rank <= 10
